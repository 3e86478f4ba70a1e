WITH moments AS (
    SELECT session_id, count(*) AS events, count(purchase) > 0 AS buys,
           (epoch_us(event_timestamp) - lag(epoch_us(event_timestamp))
               OVER (PARTITION BY session_id ORDER BY event_timestamp)) / 1e6 AS gap
    FROM {{scored_events}} WHERE session_id IS NOT NULL GROUP BY session_id, event_timestamp
)
SELECT session_id, CAST(sum(events) AS bigint) AS events,
       CAST(sum(moments.events - 1) AS bigint) AS tied_rows,
       count(*) FILTER (gap < CASE WHEN buys THEN 360 ELSE 60 END) AS short_gaps,
       count(*) FILTER (gap > CASE WHEN buys THEN 900 ELSE 600 END) AS long_gaps,
       CAST(floor(max(gap)) AS bigint) AS max_gap_seconds,
       tied_rows = 0 AND short_gaps = 0 AND long_gaps = 0 AS is_valid
FROM moments GROUP BY session_id
