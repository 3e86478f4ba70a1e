WITH taken AS (SELECT * FROM {{on_time_events}})
SELECT user_id, started_at, ended_at, events, purchases FROM {{visits}}
