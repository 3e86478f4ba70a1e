SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
       CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM documents
