WITH steps AS (
    SELECT *, record_offset - lag(record_offset) OVER w - 1 AS skipped,
           floor((epoch_us(appended_at) - epoch_us(lag(appended_at) OVER w)) / 1e6) AS pause
    FROM topic_log WINDOW w AS (PARTITION BY partition_id ORDER BY record_offset)
)
SELECT partition_id, count(*) AS records,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS bigint) AS value_bytes,
       CAST(coalesce(sum(skipped), 0) AS bigint) AS missing_offsets,
       count(*) FILTER (skipped > 0) AS offset_gaps,
       count(*) FILTER (pause < 0) AS clock_reversals,
       CAST(max(pause) AS bigint) AS longest_pause_seconds,
       count(*) / (SELECT count(*) FROM topic_log) AS record_share
FROM steps GROUP BY partition_id
