WITH marked AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'view')
              OVER (PARTITION BY session_id, product_id) AS first_view_at
    FROM customer_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT session_id, product_id, event_timestamp, count(*) AS bad_rows, first_view_at
FROM marked
WHERE event_type = 'add_to_cart' AND (first_view_at IS NULL OR first_view_at >= event_timestamp)
GROUP BY ALL
