WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM {{on_time_events}}
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, category, count(*) AS events,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS carts, count(purchase) AS purchases
FROM placed GROUP BY window_start, category
