WITH hours AS (
    SELECT hour_start, count(event_timestamp) AS events
    FROM {{every_hour}} LEFT JOIN customer_events ON date_trunc('hour', event_timestamp) = hour_start
    GROUP BY hour_start
)
SELECT h.hour_start, h.events, CAST(median(earlier.events) AS bigint) AS usual_events,
       CASE WHEN h.events > 2 * usual_events THEN 'surge'
            WHEN h.events < usual_events / 2 THEN 'drop' ELSE 'normal' END AS verdict
FROM (SELECT *, hour_start - to_days(unnest(range(1, 8))) AS earlier_start FROM hours) h
JOIN hours earlier ON earlier.hour_start = earlier_start
GROUP BY h.hour_start, h.events HAVING count(*) = 7
