WITH taken AS (SELECT * FROM {{scored_events}}),
totals AS (
    SELECT event_date, session_id, sum(total_price) AS total_session_value,
           CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE 0 END) AS bigint)
               AS total_cart_items
    FROM taken GROUP BY ALL
)
SELECT *
FROM (SELECT CAST(event_timestamp AS date) AS event_date, * FROM {{enriched}})
LEFT JOIN totals USING (event_date, session_id)
