-- The rows of `taken`, which the including query defines, with their details and derived values.
SELECT e.user_id, e.session_id, e.product_id, event_type, event_timestamp, campaign_code,
       payment_method_id, quantity, total_price,
       user_name, email, region_id, start_time, device_type, product_name, price, brand,
       child.category_name, parent.category_name AS parent_category_name,
       CASE WHEN campaign_code IS NULL THEN price ELSE price * 0.9 END AS discounted_price,
       CASE event_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3
                       ELSE 0 END AS engagement_score,
       CASE payment_method_id WHEN '1' THEN 'Credit Card' WHEN '2' THEN 'PayPal'
                              WHEN '3' THEN 'Bank Transfer' ELSE 'Unknown' END AS payment_method
FROM taken e
LEFT JOIN {{current_users}} u ON u.user_id = e.user_id
LEFT JOIN {{current_sessions}} s ON s.session_id = e.session_id
LEFT JOIN {{current_products}} p ON p.product_id = e.product_id
LEFT JOIN dim_category child ON child.category_id = p.category_id
LEFT JOIN dim_category parent ON parent.category_id = child.parent_category_id
