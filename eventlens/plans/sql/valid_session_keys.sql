SELECT session_id, count(*) AS events,
       count(DISTINCT [user_id]) AS users, count(DISTINCT [campaign_code]) AS campaigns,
       count(*) FILTER ((regexp_full_match(user_id, 'u[0-9]{6,}')
                         AND regexp_full_match(session_id, 'session_[0-9]+_[0-9]{4,}')
                         AND split_part(session_id, '_', 2) = user_id[2:]) IS NOT TRUE) AS misfit_rows
FROM customer_events WHERE session_id IS NOT NULL GROUP BY session_id
HAVING users > 1 OR campaigns > 1 OR misfit_rows > 0
