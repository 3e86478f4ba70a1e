SELECT product_id, category, count(*) AS events,
       min(event_timestamp) AS first_seen_at, max(event_timestamp) AS last_seen_at,
       row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1 AS is_main
FROM customer_events WHERE product_id IS NOT NULL AND category IS NOT NULL
GROUP BY product_id, category
QUALIFY count(*) OVER (PARTITION BY product_id) > 1
