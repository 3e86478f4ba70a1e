WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), positions AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte, bytes[place:place + 49] AS passage
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
), starts AS (
    SELECT doc_id, place, byte,
           octet_length(passage) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM positions
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM starts
), runs AS (
    SELECT *, NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_kept
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_kept) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
