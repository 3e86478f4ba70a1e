SELECT user_id, * EXCLUDE (user_id) FROM {{current_users}}
