WITH marked AS (
    SELECT *, ingested_at > max(ingested_at) OVER () - INTERVAL 24 HOUR AS added
    FROM {{scored_events}}
)
SELECT event_date, session_id, count(*) AS events, count(*) FILTER (added) AS added_events,
       event_date IN (SELECT event_date FROM marked WHERE added) AS date_rewritten,
       sum(total_price) FILTER (session_id IS NOT NULL) AS total_session_value,
       CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE 0 END)
            FILTER (session_id IS NOT NULL) AS bigint) AS total_cart_items
FROM marked GROUP BY event_date, session_id
