SELECT user_id, session_id, product_id, event_type, event_timestamp, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6) AS bigint)
           AS delay_seconds,
       CASE WHEN ingested_at > event_timestamp THEN 'late' ELSE 'ahead' END AS reason
FROM customer_events
WHERE abs(epoch_us(ingested_at) - epoch_us(event_timestamp)) > 86400000000
