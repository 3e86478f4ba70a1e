WITH credited AS (
    SELECT campaign_code AS own_code, paid,
           coalesce(campaign_code, (
               SELECT campaign_code FROM customer_events touch
               WHERE touch.user_id = p.user_id AND touch.campaign_code IS NOT NULL
                 AND touch.event_timestamp
                     BETWEEN p.event_timestamp - INTERVAL 168 HOUR AND p.event_timestamp
               ORDER BY touch.event_timestamp DESC, touch.campaign_code LIMIT 1)) AS credit
    FROM {{scored_events}} p WHERE purchase
)
SELECT credit AS campaign_code, count(*) AS purchases,
       count(credit) - count(own_code) AS indirect_purchases, sum(paid) AS revenue
FROM credited GROUP BY credit
