WITH source AS (SELECT * FROM {{last_topic_events}})
SELECT * FROM {{flat_last_day}}
