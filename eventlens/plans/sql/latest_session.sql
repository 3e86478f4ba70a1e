SELECT session_id, * EXCLUDE (session_id) FROM {{current_sessions}}
