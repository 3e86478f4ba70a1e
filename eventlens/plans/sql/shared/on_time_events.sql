SELECT * FROM {{scored_events}}
WHERE abs(epoch_us(ingested_at) - epoch_us(event_timestamp)) <= 86400000000
