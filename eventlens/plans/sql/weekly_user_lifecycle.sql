WITH users AS (
    SELECT user_id, list(DISTINCT week_start) AS weeks, min(week_start) AS first_week,
           max(max(week_start)) OVER () AS last_week
    FROM {{scored_events}} WHERE user_id IS NOT NULL GROUP BY user_id
), user_weeks AS (
    SELECT *, CAST(unnest(generate_series(first_week, last_week, INTERVAL 7 DAY)) AS date) AS week_start
    FROM users
), states AS (
    SELECT week_start, week_start = first_week AS is_new, list_contains(weeks, week_start) AS active,
           list_contains(weeks, week_start - 7) AS was_active
    FROM user_weeks
)
SELECT week_start, count(*) FILTER (active) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (active AND was_active) AS retained_users,
       active_users - new_users - retained_users AS returning_users,
       count(*) FILTER (was_active AND NOT active) AS lapsed_users
FROM states GROUP BY week_start
