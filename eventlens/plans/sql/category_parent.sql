SELECT child.*, parent.category_name AS parent_category_name
FROM dim_category child
LEFT JOIN dim_category parent ON parent.category_id = child.parent_category_id
