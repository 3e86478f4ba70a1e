-- The visits in `taken`, which the including query defines.
WITH paused AS (
    SELECT *, event_timestamp < INTERVAL 30 MINUTE
              + lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS continues
    FROM taken WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit_number
    FROM paused
)
SELECT user_id, visit_number, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS events, count(purchase) AS purchases,
       count(DISTINCT session_id) AS reported_sessions
FROM numbered GROUP BY ALL
