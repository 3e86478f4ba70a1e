SELECT * EXCLUDE (category, ingested_at) FROM customer_events
QUALIFY event_timestamp > max(event_timestamp) OVER () - INTERVAL 24 HOUR
