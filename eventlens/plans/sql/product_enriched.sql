SELECT product_id, product_name, p.category_id, child.category_name, child.parent_category_id,
       parent.category_name AS parent_category_name, price, brand
FROM {{current_products}} p
LEFT JOIN dim_category child ON child.category_id = p.category_id
LEFT JOIN dim_category parent ON parent.category_id = child.parent_category_id
