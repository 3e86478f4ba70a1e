SELECT event_date,
       CASE payment_method_id WHEN '1' THEN 'Credit Card' WHEN '2' THEN 'PayPal'
                              WHEN '3' THEN 'Bank Transfer' ELSE 'Unknown' END AS payment_method,
       count(*) AS purchases, sum(paid) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS purchase_share
FROM {{scored_events}} WHERE purchase GROUP BY event_date, payment_method
