WITH steps AS (
    SELECT CAST(viewed_at AS date) AS entry_date, steps_reached, unnest([1, 2, 3]) AS step
    FROM {{funnel}} WHERE viewed_at IS NOT NULL
)
SELECT entry_date, step, ['view', 'add_to_cart', 'purchase'][step] AS step_name,
       count(*) FILTER (steps_reached >= step) AS reached,
       CASE WHEN step < 3 THEN count(*) FILTER (steps_reached = step) END AS lost,
       lost / nullif(reached, 0) AS dropoff_rate
FROM steps GROUP BY entry_date, step
