SELECT unnest(generate_series(date_trunc('hour', min(event_timestamp)),
                              max(event_timestamp), INTERVAL 1 HOUR)) AS hour_start
FROM customer_events
