WITH taken AS (SELECT * FROM customer_events)
SELECT * FROM {{enriched}}
