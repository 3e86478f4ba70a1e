SELECT DISTINCT * EXCLUDE (ingested_at) FROM customer_events
