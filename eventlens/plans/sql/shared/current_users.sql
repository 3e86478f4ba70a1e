SELECT * FROM dim_user
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, version_id DESC) = 1
