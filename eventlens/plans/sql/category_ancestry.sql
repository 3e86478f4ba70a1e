WITH ends AS (
    SELECT *, CASE WHEN next_id IS NULL THEN 'rooted'
                   WHEN list_contains(path, next_id) THEN 'loop' ELSE 'orphaned' END AS status
    FROM {{category_walks}}
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY category_id)
)
SELECT category_id, status,
       CASE WHEN status <> 'loop' THEN reached END AS top_category_id,
       CASE WHEN status <> 'loop' THEN CAST(len(path) - 1 AS integer) END AS depth,
       CASE WHEN status <> 'loop' THEN array_to_string(path, '/') END AS id_path
FROM ends
