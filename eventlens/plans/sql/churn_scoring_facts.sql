SELECT user_id, recency_days, active_days, events, purchases FROM {{user_profiles}}
