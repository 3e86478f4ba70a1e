WITH viewed AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'view')
              OVER (PARTITION BY user_id, product_id) AS viewed_at
    FROM customer_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
), waits AS (
    SELECT user_id, product_id,
           min(epoch_us(event_timestamp) - epoch_us(viewed_at)) // 1000000 AS seconds
    FROM viewed WHERE event_type = 'purchase' AND event_timestamp > viewed_at GROUP BY ALL
)
SELECT category_id, count(*) AS conversions, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 9 + 9) // 10] AS p90_seconds
FROM waits LEFT JOIN {{current_products}} USING (product_id) GROUP BY category_id
