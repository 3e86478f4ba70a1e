SELECT p.product_id, valid_from, valid_to, price, previous_price,
       count(*) FILTER (event_type = 'view') AS views, count(purchase) AS purchases,
       CAST(coalesce(sum(quantity) FILTER (purchase), 0) AS bigint) AS units,
       purchases / nullif(views, 0) AS purchases_per_view
FROM {{price_periods}} p
LEFT JOIN {{scored_events}} e
    ON e.product_id = p.product_id AND event_timestamp >= valid_from
   AND event_timestamp < coalesce(valid_to, 'infinity')
GROUP BY p.product_id, valid_from, valid_to, price, previous_price
