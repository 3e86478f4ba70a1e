WITH missing(link, missing_id) AS (
    SELECT 'event_user', user_id FROM customer_events ANTI JOIN dim_user USING (user_id)
    UNION ALL
    SELECT 'event_session', session_id FROM customer_events ANTI JOIN dim_session USING (session_id)
    UNION ALL
    SELECT 'event_product', product_id FROM customer_events ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'user_region', CAST(region_id AS varchar)
    FROM dim_user ANTI JOIN dim_region USING (region_id)
    UNION ALL
    SELECT 'product_category', CAST(category_id AS varchar)
    FROM dim_product ANTI JOIN dim_category USING (category_id)
    UNION ALL
    SELECT 'category_parent', CAST(child.parent_category_id AS varchar)
    FROM dim_category child
    ANTI JOIN dim_category parent ON parent.category_id = child.parent_category_id
)
SELECT link, missing_id, count(*) AS referring_rows
FROM missing WHERE missing_id IS NOT NULL GROUP BY ALL
