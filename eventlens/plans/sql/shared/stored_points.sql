-- Stored events as points; of those with the same tags and time, the last to arrive has place 1.
WITH points AS (
    SELECT 'ecommerce_transactions' AS measurement, user_id, campaign_code,
           event_type AS action_type, category,
           CASE WHEN purchase THEN payment_method_id END AS payment_method_id,
           event_timestamp AS point_time, session_id, product_id,
           CASE WHEN purchase THEN quantity END AS quantity,
           CASE WHEN purchase THEN total_price END AS total_price, ingested_at
    FROM {{scored_events}}
)
SELECT * EXCLUDE (ingested_at), row_number() OVER (
    PARTITION BY user_id, campaign_code, action_type, category, payment_method_id, point_time
    ORDER BY ingested_at DESC, session_id DESC NULLS LAST, product_id DESC NULLS LAST,
             quantity DESC NULLS LAST, total_price DESC NULLS LAST) AS place
FROM points
