WITH buyers AS (
    SELECT user_id, max(event_timestamp) AS last_purchase_at, count(*) AS purchases,
           CAST(round(sum(CAST(paid AS decimal(38, 6))), 2) AS double) AS spend
    FROM {{scored_events}} WHERE purchase AND user_id IS NOT NULL GROUP BY user_id
), scored AS (
    SELECT *,
           CAST(5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER () + 1 AS integer)
               AS recency_score,
           CAST(5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () + 1 AS integer)
               AS frequency_score,
           CAST(5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () + 1 AS integer)
               AS spend_score
    FROM buyers
)
SELECT *, CASE WHEN recency_score >= 3 AND frequency_score + spend_score >= 7 THEN 'loyal'
               WHEN recency_score >= 3 THEN 'promising'
               WHEN frequency_score + spend_score >= 7 THEN 'at_risk' ELSE 'dormant' END AS segment
FROM scored
