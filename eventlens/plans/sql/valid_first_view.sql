WITH marked AS (
    SELECT *, event_timestamp = min(event_timestamp) OVER (PARTITION BY session_id) AS opening
    FROM customer_events WHERE session_id IS NOT NULL
)
SELECT session_id, min(event_timestamp) AS first_event_at,
       min(event_type) FILTER (opening) AS first_event_type,
       min(event_timestamp) FILTER (event_type = 'view') AS first_view_at
FROM marked GROUP BY session_id
HAVING count(*) FILTER (opening AND event_type = 'view') = 0
