SELECT campaign_code, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (purchase) AS buying_sessions,
       buying_sessions / nullif(sessions, 0) AS conversion_rate,
       sum(paid) AS revenue,
       coalesce(sum(quantity * price) FILTER (purchase), 0) AS list_value,
       CASE WHEN campaign_code IS NULL THEN 0 ELSE list_value / 10 END AS discount_cost
FROM {{scored_events}} LEFT JOIN {{current_products}} USING (product_id)
GROUP BY campaign_code
