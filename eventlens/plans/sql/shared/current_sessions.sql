SELECT * FROM dim_session
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY updated_at DESC NULLS LAST, version_id DESC) = 1
