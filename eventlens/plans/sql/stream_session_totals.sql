SELECT session_id, count(*) AS events, max(event_timestamp) AS last_event_at,
       sum(total_price) AS total_session_value,
       CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE 0 END) AS bigint)
           AS total_cart_items
FROM customer_events WHERE session_id IS NOT NULL GROUP BY session_id
