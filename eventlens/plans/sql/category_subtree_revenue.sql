WITH sales AS (
    SELECT category_id, paid
    FROM {{scored_events}} JOIN {{current_products}} USING (product_id) WHERE purchase
)
SELECT reached AS category_id, count(DISTINCT w.category_id) AS subtree_categories,
       coalesce(sum(paid) FILTER (w.category_id = reached), 0) AS own_revenue,
       count(paid) AS subtree_purchases, coalesce(sum(paid), 0) AS subtree_revenue
FROM {{category_walks}} w LEFT JOIN sales ON sales.category_id = w.category_id
GROUP BY reached
