SELECT CAST(grouping(event_type) + grouping(campaign_code) AS integer) AS rollup_level,
       event_type, campaign_code,
       count(*) AS events, count(DISTINCT user_id) AS users, sum(paid) AS revenue
FROM {{scored_events}} GROUP BY ROLLUP (event_type, campaign_code) HAVING events > 0
