SELECT user_id, session_id, product_id, event_type, event_timestamp,
       region_id, country, state, city, postal_code
FROM customer_events
LEFT JOIN {{current_users}} USING (user_id)
LEFT JOIN dim_region USING (region_id)
