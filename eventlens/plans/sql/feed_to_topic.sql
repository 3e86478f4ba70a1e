SELECT line_id, 'data' AS record_key, line_text AS record_value,
       CAST(strlen(line_text) AS integer) AS value_bytes
FROM event_feed WHERE line_text <> ''
