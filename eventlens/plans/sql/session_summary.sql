SELECT session_id, s.user_id, device_type,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
       (epoch_us(last_event_at) - epoch_us(first_event_at)) // 1000000 AS duration_seconds,
       count(*) AS events, count(DISTINCT product_id) AS products, count(purchase) AS purchases,
       CAST(sum(score) AS bigint) AS engagement
FROM {{scored_events}} LEFT JOIN {{current_sessions}} s USING (session_id)
WHERE session_id IS NOT NULL GROUP BY session_id, s.user_id, device_type
