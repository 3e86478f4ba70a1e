WITH purchases AS (
    SELECT *, CAST(CAST(total_price AS varchar) AS decimal(38, 2)) AS amount
    FROM customer_events WHERE event_type = 'purchase'
)
SELECT user_id, session_id, product_id, event_timestamp, quantity, total_price,
       CASE WHEN quantity IS NULL OR total_price IS NULL THEN 'missing_value'
            WHEN quantity < 1 OR quantity > 5 THEN 'bad_quantity'
            WHEN amount < 10 * quantity THEN 'price_too_low'
            WHEN amount > 500 * quantity THEN 'price_too_high' END AS reason
FROM purchases WHERE reason IS NOT NULL
