WITH source AS (SELECT * FROM customer_events)
SELECT * FROM {{flat_last_day}}
