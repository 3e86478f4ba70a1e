WITH active AS (SELECT DISTINCT user_id, event_date FROM {{scored_events}}),
days AS (
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS date)
           AS activity_date
    FROM active
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (event_date = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (event_date > activity_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       daily_users / nullif(monthly_users, 0) AS stickiness
FROM days LEFT JOIN active ON event_date BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
