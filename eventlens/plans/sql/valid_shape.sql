WITH judged AS (
    SELECT event_date,
           user_id IS NULL OR session_id IS NULL OR product_id IS NULL AS missing,
           score = 0 AS unknown_type,
           purchase IS TRUE
               AND (quantity IS NULL OR total_price IS NULL OR payment_method_id IS NULL) AS incomplete,
           purchase IS NULL
               AND NOT (quantity IS NULL AND total_price IS NULL AND payment_method_id IS NULL) AS stray
    FROM {{scored_events}}
)
SELECT event_date, count(*) AS events,
       count(*) FILTER (missing) AS missing_ids,
       count(*) FILTER (unknown_type) AS unknown_types,
       count(*) FILTER (incomplete) AS incomplete_purchases,
       count(*) FILTER (stray) AS stray_fields,
       count(*) FILTER (missing OR unknown_type OR incomplete OR stray) AS bad_events
FROM judged GROUP BY event_date
