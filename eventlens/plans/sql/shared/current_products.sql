SELECT * FROM dim_product
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, version_id DESC) = 1
