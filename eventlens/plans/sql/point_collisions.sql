WITH variants AS (
    SELECT * EXCLUDE (place), count(*) AS repeats, min(place) = 1 AS kept
    FROM {{stored_points}} GROUP BY ALL
)
SELECT CAST(point_time AS date) AS event_date, CAST(sum(repeats) AS bigint) AS events,
       count(*) FILTER (kept) AS points, CAST(sum(repeats - 1) AS bigint) AS copies,
       count(*) FILTER (NOT kept) AS lost_events,
       coalesce(sum(total_price) FILTER (NOT kept), 0) AS lost_revenue
FROM variants GROUP BY event_date
