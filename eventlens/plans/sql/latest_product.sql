SELECT product_id, * EXCLUDE (product_id) FROM {{current_products}}
