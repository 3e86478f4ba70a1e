SELECT hour_start, count(event_timestamp) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions, count(purchase) AS purchases,
       coalesce(sum(paid), 0) AS revenue
FROM {{every_hour}} LEFT JOIN {{scored_events}} ON date_trunc('hour', event_timestamp) = hour_start
GROUP BY hour_start
