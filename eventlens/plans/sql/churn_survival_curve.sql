WITH users AS (
    SELECT CAST(max(event_date) - min(event_date) AS integer) AS lifetime_days,
           max(event_timestamp) + INTERVAL 168 HOUR
               <= (SELECT max(event_timestamp) FROM customer_events) AS gone
    FROM {{scored_events}} WHERE user_id IS NOT NULL GROUP BY user_id
), lifetimes AS (
    SELECT lifetime_days,
           (SELECT count(*) FROM users other WHERE other.lifetime_days >= users.lifetime_days)
               AS at_risk,
           count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM users GROUP BY lifetime_days
)
SELECT *, product((at_risk - churned) / at_risk) OVER (ORDER BY lifetime_days) AS survival
FROM lifetimes
