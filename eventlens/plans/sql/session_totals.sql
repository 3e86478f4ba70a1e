SELECT session_id, count(*) AS events, sum(total_price) AS total_session_value,
       CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE 0 END) AS bigint)
           AS total_cart_items
FROM customer_events GROUP BY session_id
