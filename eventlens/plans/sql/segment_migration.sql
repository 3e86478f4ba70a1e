WITH earlier AS (
    WITH customer_events AS (
        FROM main.customer_events
        WHERE event_timestamp
              <= (SELECT max(event_timestamp) FROM main.customer_events) - INTERVAL 7 DAY
    )
    SELECT user_id, segment AS from_segment FROM {{segments}}
), moves AS (
    SELECT coalesce(from_segment, 'new') AS from_segment, segment AS to_segment, count(*) AS buyers
    FROM {{segments}} LEFT JOIN earlier USING (user_id) GROUP BY ALL
)
SELECT *, buyers / sum(buyers) OVER (PARTITION BY from_segment) AS share FROM moves
