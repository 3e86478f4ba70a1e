WITH steps AS MATERIALIZED (
    SELECT session_id, event_timestamp, CASE WHEN score > 0 THEN event_type ELSE 'other' END AS step,
           row_number() OVER (
               PARTITION BY session_id ORDER BY event_timestamp, nullif(score, 0) NULLS LAST) AS number
    FROM {{scored_events}} WHERE session_id IS NOT NULL
), moves AS (
    SELECT coalesce(a.step, 'start') AS from_step, coalesce(b.step, 'exit') AS to_step,
           (epoch_us(b.event_timestamp) - epoch_us(a.event_timestamp)) / 1e6 AS seconds
    FROM steps a FULL JOIN steps b ON a.session_id = b.session_id AND b.number = a.number + 1
)
SELECT from_step, to_step, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS share, avg(seconds) AS mean_seconds
FROM moves GROUP BY from_step, to_step
