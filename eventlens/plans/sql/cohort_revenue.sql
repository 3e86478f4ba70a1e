WITH active AS (
    SELECT *, min(week_start) OVER (PARTITION BY user_id) AS cohort_week,
           max(week_start) OVER () AS last_week
    FROM {{scored_events}} WHERE user_id IS NOT NULL
), cells AS (
    SELECT cohort_week,
           CAST(unnest(range((last_week - cohort_week) // 7 + 1)) AS integer) AS week_offset,
           count(DISTINCT user_id) AS cohort_size
    FROM active GROUP BY cohort_week, last_week
), weekly AS (
    SELECT c.cohort_week, week_offset, cohort_size,
           count(DISTINCT user_id) FILTER (purchase) AS buyers, coalesce(sum(paid), 0) AS revenue
    FROM cells c
    LEFT JOIN active a
        ON a.cohort_week = c.cohort_week AND week_start = c.cohort_week + 7 * week_offset
    GROUP BY c.cohort_week, week_offset, cohort_size
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_offset) / cohort_size
          AS value_per_user
FROM weekly
