SELECT * EXCLUDE (partition_id, record_offset, appended_at) FROM {{topic_events}}
QUALIFY row_number() OVER (
    PARTITION BY user_id, campaign_code, event_type, category, payment_method_id, event_timestamp
    ORDER BY appended_at DESC, partition_id DESC, record_offset DESC) = 1
