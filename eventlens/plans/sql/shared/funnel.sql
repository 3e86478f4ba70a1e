WITH views AS (
    SELECT session_id, min(event_timestamp) FILTER (event_type = 'view') AS viewed_at
    FROM customer_events WHERE session_id IS NOT NULL GROUP BY session_id
), carts AS (
    SELECT *, (SELECT min(event_timestamp) FROM customer_events e
               WHERE e.session_id = views.session_id AND event_type = 'add_to_cart'
                 AND event_timestamp > viewed_at) AS carted_at
    FROM views
), purchases AS (
    SELECT *, (SELECT min(event_timestamp) FROM customer_events e
               WHERE e.session_id = carts.session_id AND event_type = 'purchase'
                 AND event_timestamp > carted_at) AS purchased_at
    FROM carts
)
SELECT *, CAST(list_count([viewed_at, carted_at, purchased_at]) AS integer) AS steps_reached
FROM purchases
