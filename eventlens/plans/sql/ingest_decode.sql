SELECT * FROM {{topic_events}}
