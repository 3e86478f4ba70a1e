SELECT date_trunc('hour', event_timestamp) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events, sum(paid) AS revenue
FROM {{on_time_events}} GROUP BY window_start, event_type
