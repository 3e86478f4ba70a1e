SELECT user_id, recency_days, events, purchases, spend FROM {{user_profiles}}
