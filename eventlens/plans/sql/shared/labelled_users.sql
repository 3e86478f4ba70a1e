WITH marked AS (
    SELECT *, max(event_timestamp) OVER () - INTERVAL 168 HOUR AS cutoff,
           max(event_timestamp) OVER (PARTITION BY user_id) AS last_ever
    FROM {{scored_events}}
)
SELECT user_id, last_ever <= cutoff AS churned,
       CAST((epoch_us(cutoff) - epoch_us(max(event_timestamp))) // 86400000000 AS integer)
           AS recency_days,
       CAST((epoch_us(cutoff) - epoch_us(min(event_timestamp))) // 86400000000 AS integer)
           AS tenure_days,
       count(*) AS events, count(DISTINCT event_date) AS active_days, count(purchase) AS purchases,
       sum(paid) AS spend, avg(score) AS mean_engagement
FROM marked WHERE user_id IS NOT NULL AND event_timestamp <= cutoff
GROUP BY user_id, cutoff, last_ever
