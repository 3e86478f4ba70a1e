-- The flat rows for the last 24 hours of `source`, which the including query defines.
WITH taken AS (
    SELECT * FROM source
    WHERE event_timestamp > (SELECT max(event_timestamp) FROM source) - INTERVAL 24 HOUR
), totals AS (
    SELECT session_id, sum(total_price) AS total_session_value,
           CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE 0 END) AS bigint)
               AS total_cart_items
    FROM taken GROUP BY session_id
)
SELECT * FROM {{enriched}} LEFT JOIN totals USING (session_id)
