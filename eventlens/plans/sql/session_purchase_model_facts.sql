WITH started AS (
    SELECT *, min(event_timestamp) OVER (PARTITION BY session_id) AS started_at
    FROM {{scored_events}} WHERE session_id IS NOT NULL
)
SELECT session_id, started_at,
       count(campaign_code) FILTER (event_timestamp = started_at) > 0 AS has_campaign,
       started_at + INTERVAL 168 HOUR > (SELECT max(event_timestamp) FROM customer_events)
           AS held_out,
       count(purchase) > 0 AS purchased
FROM started GROUP BY session_id, started_at
