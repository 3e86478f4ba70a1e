WITH known AS (FROM customer_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL),
purchases AS (
    SELECT session_id, product_id, event_timestamp, count(*) AS bad_rows
    FROM known WHERE event_type = 'purchase' GROUP BY ALL
), history AS (
    SELECT p.*,
           count(*) FILTER (e.event_type = 'add_to_cart') AS carts,
           count(*) FILTER (e.event_type = 'add_to_cart' AND e.product_id = p.product_id) AS own_carts,
           count(*) FILTER (e.event_type = 'view' AND e.product_id = p.product_id) AS own_views
    FROM purchases p
    LEFT JOIN known e ON e.session_id = p.session_id AND e.event_timestamp < p.event_timestamp
    GROUP BY ALL
)
SELECT session_id, product_id, event_timestamp,
       CASE WHEN carts > 0 THEN 'not_in_cart' ELSE 'not_viewed' END AS reason, bad_rows
FROM history WHERE CASE WHEN carts > 0 THEN own_carts ELSE own_views END = 0
