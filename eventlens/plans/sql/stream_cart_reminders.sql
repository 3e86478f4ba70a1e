WITH counted AS (SELECT * FROM {{on_time_events}}),
carts AS (
    SELECT DISTINCT user_id, product_id, event_timestamp AS carted_at,
           event_timestamp + INTERVAL 60 MINUTE AS due_at
    FROM counted WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT * FROM carts c
WHERE due_at <= (SELECT max(event_timestamp) FROM counted)
  AND NOT EXISTS (FROM counted p
                  WHERE purchase AND p.user_id = c.user_id AND p.product_id = c.product_id
                    AND event_timestamp BETWEEN carted_at AND due_at)
