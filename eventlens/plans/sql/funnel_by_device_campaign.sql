WITH campaigns AS (
    SELECT session_id, count(campaign_code) > 0 AS has_campaign FROM customer_events GROUP BY ALL
)
SELECT device_type, has_campaign, count(*) AS viewed, count(carted_at) AS carted,
       count(purchased_at) AS purchased, purchased / viewed AS conversion_rate
FROM {{funnel}}
JOIN campaigns USING (session_id)
LEFT JOIN {{current_sessions}} USING (session_id)
WHERE viewed_at IS NOT NULL GROUP BY device_type, has_campaign
