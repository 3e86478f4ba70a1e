WITH viewed AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'view')
              OVER (PARTITION BY session_id, product_id) AS viewed_at
    FROM customer_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT session_id, product_id,
           min(event_timestamp) FILTER (event_type = 'add_to_cart' AND event_timestamp > viewed_at)
               AS carted_at,
           max(event_timestamp) FILTER (event_type = 'purchase' AND event_timestamp > viewed_at)
               AS bought_at
    FROM viewed WHERE viewed_at IS NOT NULL GROUP BY ALL
)
SELECT product_id, count(*) AS viewing_sessions, count(carted_at) AS carting_sessions,
       count(*) FILTER (bought_at > carted_at) AS cart_buying_sessions,
       count(bought_at) - cart_buying_sessions AS direct_buying_sessions,
       count(bought_at) / count(*) AS conversion_rate
FROM pairs GROUP BY product_id
