WITH known AS (
    FROM customer_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND product_id IS NOT NULL
), purchases AS (FROM known WHERE event_type = 'purchase'),
carts AS (
    SELECT user_id, session_id, product_id, max(event_timestamp) AS last_carted_at
    FROM known WHERE event_type = 'add_to_cart' GROUP BY ALL
)
SELECT c.*,
       (SELECT min(event_timestamp) FROM purchases p
        WHERE p.user_id = c.user_id AND p.product_id = c.product_id
          AND p.session_id <> c.session_id AND event_timestamp > last_carted_at) AS recovered_at,
       price
FROM carts c LEFT JOIN {{current_products}} USING (product_id)
WHERE NOT EXISTS (FROM purchases p
                  WHERE p.user_id = c.user_id AND p.product_id = c.product_id
                    AND p.session_id = c.session_id AND event_timestamp >= last_carted_at)
