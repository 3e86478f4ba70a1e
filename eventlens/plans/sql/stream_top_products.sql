SELECT event_date,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY sum(score) DESC, product_id)
            AS integer) AS place,
       product_id, CAST(sum(score) AS bigint) AS engagement
FROM {{on_time_events}} WHERE product_id IS NOT NULL
GROUP BY event_date, product_id HAVING sum(score) > 0
QUALIFY place <= 10
