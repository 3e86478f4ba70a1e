SELECT user_id, min(event_timestamp) AS first_seen_at, max(event_timestamp) AS last_seen_at,
       CAST(((SELECT epoch_us(max(event_timestamp)) FROM customer_events)
             - epoch_us(max(event_timestamp))) // 86400000000 AS integer) AS recency_days,
       count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT event_date) AS active_days, count(purchase) AS purchases,
       sum(paid) AS spend, avg(score) AS mean_engagement
FROM {{scored_events}} WHERE user_id IS NOT NULL GROUP BY user_id
