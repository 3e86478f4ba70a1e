WITH waits AS (
    SELECT *, unnest([0, 1, 6, 24]) AS wait_hours FROM {{scored_events}}
), judged AS (
    SELECT *, ingested_at >= event_date + to_hours(24 + wait_hours) AS missed FROM waits
)
SELECT event_date, wait_hours, count(*) AS events, count(*) FILTER (missed) AS missed_events,
       coalesce(sum(paid) FILTER (missed), 0) AS missed_revenue,
       missed_events / events AS missed_share
FROM judged GROUP BY event_date, wait_hours
