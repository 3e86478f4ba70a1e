-- One row per category and each distinct category at or above it.
WITH RECURSIVE walks AS (
    SELECT category_id, category_id AS reached, parent_category_id AS next_id, [category_id] AS path
    FROM dim_category
    UNION ALL
    SELECT w.category_id, c.category_id, c.parent_category_id, list_prepend(c.category_id, path)
    FROM walks w JOIN dim_category c ON c.category_id = next_id
    WHERE NOT list_contains(path, next_id)
)
SELECT * FROM walks
