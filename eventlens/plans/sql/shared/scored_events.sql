SELECT *,
       CAST(event_timestamp AS date) AS event_date,
       CAST(date_trunc('week', event_timestamp) AS date) AS week_start,
       CASE event_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3
                       ELSE 0 END AS score,
       CASE WHEN event_type = 'purchase' THEN true END AS purchase,
       CASE WHEN event_type = 'purchase' THEN coalesce(total_price, 0) ELSE 0 END AS paid
FROM customer_events
