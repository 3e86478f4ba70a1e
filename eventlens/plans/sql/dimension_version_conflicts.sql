WITH versions AS (
    SELECT 'dim_user' AS dimension, user_id AS entity_id, updated_at, version_id,
           json_array(user_name, email, region_id) AS variant FROM dim_user
    UNION ALL
    SELECT 'dim_product', product_id, updated_at, version_id,
           json_array(product_name, category_id, price, brand) FROM dim_product
    UNION ALL
    SELECT 'dim_session', session_id, updated_at, version_id,
           json_array(user_id, start_time, device_type) FROM dim_session
)
SELECT dimension, entity_id, updated_at, count(DISTINCT version_id) AS versions,
       count(DISTINCT variant) AS variants, max(version_id) AS winning_version_id,
       rank() OVER (PARTITION BY dimension, entity_id ORDER BY updated_at DESC NULLS LAST) = 1
           AS is_latest
FROM versions WHERE entity_id IS NOT NULL
GROUP BY dimension, entity_id, updated_at
QUALIFY variants > 1
