WITH texts AS (
    SELECT *, try(decode(record_value)) AS text FROM topic_log
), objects AS MATERIALIZED (
    SELECT partition_id, record_offset, text, appended_at::date AS append_date,
           count(*) OVER (PARTITION BY appended_at::date) AS objects
    FROM texts WHERE try(json_type(text)) = 'OBJECT'
), members AS (
    SELECT partition_id, record_offset, append_date, objects, member.key AS member_name,
           CASE arg_max(member.type, member.id)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
           END AS json_type
    FROM objects, json_each(text) AS member GROUP BY 1, 2, 3, 4, 5
)
SELECT append_date, member_name, json_type, count(*) AS records, count(*) / max(objects) AS share,
       min(append_date) OVER (PARTITION BY member_name, json_type) AS first_seen_date,
       CASE json_type
           WHEN 'string' THEN member_name IN ('user_id', 'session_id', 'campaign_code',
               'action_type', 'product_id', 'category', 'timestamp', 'payment_method_id')
           WHEN 'number' THEN member_name IN ('quantity', 'total_price')
           ELSE json_type = 'null' AND member_name = 'campaign_code'
       END AS is_expected
FROM members GROUP BY 1, 2, 3
