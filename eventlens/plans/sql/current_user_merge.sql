SELECT user_id, user_name, email, region_id, updated_at, version_id FROM {{current_users}}
