WITH taken AS (SELECT * FROM {{scored_events}})
SELECT * FROM {{visits}}
