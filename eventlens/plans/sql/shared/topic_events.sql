SELECT partition_id, record_offset, appended_at,
       value['user_id'] AS user_id,
       value['session_id'] AS session_id,
       value['product_id'] AS product_id,
       value['action_type'] AS event_type,
       event_timestamp,
       value['campaign_code'] AS campaign_code,
       CASE WHEN event_type = 'purchase' THEN value['payment_method_id'] END AS payment_method_id,
       CASE WHEN event_type = 'purchase' THEN try_cast(value['quantity'] AS integer) END AS quantity,
       CASE WHEN event_type = 'purchase' THEN try_cast(value['total_price'] AS double) END
           AS total_price,
       value['category'] AS category
FROM {{judged_records}} WHERE reason IS NULL
