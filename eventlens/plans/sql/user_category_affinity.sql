SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY sum(score) DESC, category) AS integer)
           AS place,
       category, CAST(sum(score) AS bigint) AS engagement,
       sum(score) / sum(sum(score)) OVER (PARTITION BY user_id) AS share
FROM {{scored_events}} WHERE user_id IS NOT NULL AND category IS NOT NULL AND score > 0
GROUP BY user_id, category
QUALIFY place <= 3
