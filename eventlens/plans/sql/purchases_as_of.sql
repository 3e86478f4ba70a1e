WITH priced AS (
    SELECT e.*, (SELECT price FROM dim_product p
                 WHERE p.product_id = e.product_id AND updated_at <= event_timestamp
                 ORDER BY updated_at DESC, version_id DESC LIMIT 1) AS price_then
    FROM customer_events e WHERE event_type = 'purchase'
)
SELECT session_id, product_id, event_timestamp, quantity, total_price, price_then,
       price AS current_price,
       quantity * price_then * CASE WHEN campaign_code IS NULL THEN 1 ELSE 0.9 END AS expected_total
FROM priced LEFT JOIN {{current_products}} USING (product_id)
