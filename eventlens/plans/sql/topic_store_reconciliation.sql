WITH sides AS (
    SELECT user_id, session_id, product_id, event_type, event_timestamp, true AS topic
    FROM {{topic_events}}
    UNION ALL
    SELECT user_id, session_id, product_id, event_type, event_timestamp, false FROM customer_events
), events AS (
    SELECT * EXCLUDE (topic),
           count(*) FILTER (topic) AS published, count(*) FILTER (NOT topic) AS stored
    FROM sides GROUP BY ALL
)
SELECT CAST(event_timestamp AS date) AS event_date,
       count(*) FILTER (published > 0 AND stored > 0) AS in_both,
       count(*) FILTER (stored = 0) AS topic_only,
       count(*) FILTER (published = 0) AS store_only,
       CAST(sum(published) - in_both - topic_only AS bigint) AS topic_repeats,
       CAST(sum(stored) - in_both - store_only AS bigint) AS store_repeats
FROM events GROUP BY event_date HAVING sum(published) > 0
