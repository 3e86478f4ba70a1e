WITH sales AS (
    SELECT week_start, category_id, brand, count(*) AS purchases,
           CAST(round(sum(CAST(paid AS decimal(38, 6))), 2) AS double) AS revenue
    FROM {{scored_events}} JOIN {{current_products}} USING (product_id)
    WHERE purchase AND category_id IS NOT NULL AND brand IS NOT NULL GROUP BY ALL
)
SELECT week_start, category_id,
       CAST(row_number() OVER (w ORDER BY revenue DESC, brand) AS integer) AS place,
       brand, purchases, revenue, purchases / sum(purchases) OVER w AS purchase_share
FROM sales WINDOW w AS (PARTITION BY week_start, category_id)
QUALIFY place <= 3
