-- Topic records that are not blank, with their members and the reason why they are invalid.
WITH texts AS (
    SELECT *, try(decode(record_value)) AS text FROM topic_log WHERE record_value IS NOT NULL
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
    FROM texts WHERE text IS NULL OR trim(text, ' ') <> ''
), last_members AS (
    SELECT partition_id, record_offset, member.key, arg_max(member.value, member.id) AS value
    FROM objects, json_each(object) AS member GROUP BY ALL
), members AS (
    SELECT partition_id, record_offset,
           map(list(key), list(value ->> '$')) AS value,
           map(list(key), list(json_type(value))) AS kind
    FROM last_members GROUP BY ALL
), timed AS (
    SELECT *, try_strptime(value['timestamp'], '%Y-%m-%dT%H:%M:%SZ') AS event_timestamp
    FROM objects LEFT JOIN members USING (partition_id, record_offset)
)
SELECT *, CASE
    WHEN text IS NULL THEN 'bad_encoding'
    WHEN object IS NULL THEN 'bad_json'
    WHEN (kind['user_id'] = 'VARCHAR' AND kind['session_id'] = 'VARCHAR'
          AND kind['action_type'] = 'VARCHAR' AND kind['product_id'] = 'VARCHAR'
          AND kind['category'] = 'VARCHAR'
          AND coalesce(kind['campaign_code'], 'NULL') IN ('VARCHAR', 'NULL')) IS NOT TRUE
        THEN 'bad_field'
    WHEN (strftime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ') = value['timestamp']) IS NOT TRUE
        THEN 'bad_timestamp'
    WHEN value['action_type'] = 'purchase'
         AND (kind['quantity'] IN ('BIGINT', 'UBIGINT')
              AND try_cast(value['quantity'] AS integer) IS NOT NULL
              AND kind['total_price'] IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND kind['payment_method_id'] = 'VARCHAR') IS NOT TRUE
        THEN 'bad_purchase'
END AS reason
FROM timed
