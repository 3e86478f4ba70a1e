WITH dated AS (
    SELECT * FROM dim_product WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY version_id DESC) = 1
), changes AS (
    SELECT * FROM dated WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT product_id, updated_at AS valid_from, lead(updated_at) OVER v AS valid_to,
       price, lag(price) OVER v AS previous_price
FROM changes WINDOW v AS (PARTITION BY product_id ORDER BY updated_at)
