WITH parts AS (
    SELECT event_timestamp,
           concat_ws(',', 'ecommerce_transactions',
               'action_type=' || regexp_replace(nullif(event_type, ''), '[, =]', '\\\0', 'g'),
               'campaign_code=' || regexp_replace(nullif(campaign_code, ''), '[, =]', '\\\0', 'g'),
               'category=' || regexp_replace(nullif(category, ''), '[, =]', '\\\0', 'g'),
               CASE WHEN purchase THEN 'payment_method_id='
                   || regexp_replace(nullif(payment_method_id, ''), '[, =]', '\\\0', 'g') END,
               'user_id=' || regexp_replace(nullif(user_id, ''), '[, =]', '\\\0', 'g')) AS tags,
           concat_ws(',',
               'product_id="' || regexp_replace(product_id, '["\\]', '\\\0', 'g') || '"',
               CASE WHEN purchase THEN 'quantity=' || quantity || 'i' END,
               'session_id="' || regexp_replace(session_id, '["\\]', '\\\0', 'g') || '"',
               CASE WHEN purchase THEN 'total_price='
                   || CAST(CAST(total_price AS varchar) AS decimal(38, 2)) END) AS fields
    FROM {{scored_events}}
)
SELECT event_timestamp,
       replace(tags || ' ' || fields, chr(10), '\n') || ' ' || epoch_ns(event_timestamp) AS line
FROM parts WHERE fields <> ''
