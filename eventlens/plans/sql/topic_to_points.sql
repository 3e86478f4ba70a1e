SELECT 'ecommerce_transactions' AS measurement, user_id, campaign_code, event_type AS action_type,
       category, payment_method_id, event_timestamp AS point_time,
       session_id, product_id, quantity, total_price
FROM {{last_topic_events}}
