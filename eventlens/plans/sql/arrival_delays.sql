WITH delays AS (
    SELECT CAST(ingested_at AS date) AS arrival_date,
           CAST(floor((epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6) AS bigint) AS delay
    FROM customer_events
)
SELECT arrival_date, count(*) AS events, avg(delay) AS mean_seconds,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_seconds,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds
FROM delays GROUP BY arrival_date
