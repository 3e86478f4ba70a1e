SELECT CAST(grouping(country) + grouping(state) + grouping(city) AS integer) AS rollup_level,
       country, state, city,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(paid) AS revenue
FROM {{scored_events}}
LEFT JOIN {{current_users}} USING (user_id)
LEFT JOIN dim_region USING (region_id)
WHERE purchase GROUP BY ROLLUP (country, state, city) HAVING purchases > 0
