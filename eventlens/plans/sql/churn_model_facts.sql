SELECT user_id, user_id LIKE '%0' OR user_id LIKE '%5' AS held_out, churned FROM {{labelled_users}}
