WITH sales AS (
    SELECT product_id, count(*) AS purchases, CAST(coalesce(sum(quantity), 0) AS bigint) AS units,
           count(DISTINCT user_id) AS buyers,
           CAST(round(sum(CAST(paid AS decimal(38, 6))), 2) AS double) AS revenue
    FROM {{scored_events}} WHERE purchase AND product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS integer) AS place,
       product_id, product_name, brand, purchases, units, buyers, revenue
FROM sales LEFT JOIN {{current_products}} USING (product_id)
QUALIFY place <= 10
