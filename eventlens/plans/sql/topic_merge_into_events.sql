WITH incoming AS (
    SELECT *, row(user_id, campaign_code, event_type, category, payment_method_id, event_timestamp)
              AS identity
    FROM {{last_topic_events}}
), stored AS (
    SELECT * EXCLUDE (ingested_at),
           row(user_id, campaign_code, event_type, category, payment_method_id, event_timestamp)
           AS identity
    FROM customer_events
)
SELECT * EXCLUDE (identity), 'kept' AS outcome FROM stored
WHERE NOT EXISTS (FROM incoming WHERE incoming.identity IS NOT DISTINCT FROM stored.identity)
UNION ALL
SELECT * EXCLUDE (identity),
       CASE WHEN EXISTS (FROM stored WHERE incoming.identity IS NOT DISTINCT FROM stored.identity)
            THEN 'replaced' ELSE 'inserted' END
FROM incoming
