WITH active AS (
    SELECT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS cohort_date,
           max(event_date) OVER () AS last_date
    FROM {{scored_events}} WHERE user_id IS NOT NULL GROUP BY user_id, event_date
), cells AS (
    SELECT cohort_date, CAST(unnest(range(last_date - cohort_date + 1)) AS integer) AS day_offset,
           count(DISTINCT user_id) AS cohort_size
    FROM active GROUP BY cohort_date, last_date
)
SELECT c.cohort_date, day_offset, cohort_size, count(user_id) AS active_users,
       active_users / cohort_size AS retention_rate
FROM cells c
LEFT JOIN active a ON a.cohort_date = c.cohort_date AND event_date = c.cohort_date + day_offset
GROUP BY c.cohort_date, day_offset, cohort_size
