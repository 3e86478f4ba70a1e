SELECT partition_id, record_offset, appended_at, reason,
       CAST(octet_length(record_value) AS integer) AS value_bytes
FROM {{judged_records}} WHERE reason IS NOT NULL
