WITH open_minutes AS (
    SELECT session_id, unnest(generate_series(date_trunc('minute', min(event_timestamp)),
                                              max(event_timestamp), INTERVAL 1 MINUTE)) AS minute
    FROM customer_events WHERE session_id IS NOT NULL GROUP BY session_id
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY minute) AS sessions FROM open_minutes
)
SELECT date_trunc('hour', minute) AS hour_start, count(DISTINCT session_id) AS open_sessions,
       max(sessions) AS peak_sessions, first(minute ORDER BY sessions DESC, minute) AS peak_minute
FROM counted GROUP BY hour_start
