WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM dim_user WHERE user_id IS NOT NULL
), reach AS (
    SELECT user_id, user_id AS other FROM uses
    UNION
    SELECT reach.user_id, b.user_id
    FROM reach JOIN uses a ON a.user_id = other JOIN uses b ON b.address = a.address
    WHERE a.address <> ''
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
