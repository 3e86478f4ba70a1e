SELECT * EXCLUDE (appended_at) FROM {{topic_events}}
