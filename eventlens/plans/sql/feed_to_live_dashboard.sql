WITH topic_log AS (
    SELECT 0 AS partition_id, line_id AS record_offset, received_at AS appended_at,
           encode(line_text) AS record_value
    FROM event_feed
)
SELECT date_trunc('hour', event_timestamp) AS hour_start, category, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(quantity), 0)::bigint AS units, coalesce(sum(total_price), 0) AS revenue
FROM {{last_topic_events}}
GROUP BY 1, 2
