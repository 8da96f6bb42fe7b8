SELECT field,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS n_records, count(DISTINCT arrival) AS n_messages, min(appended_at) AS first_seen,
    max(appended_at) AS last_seen
FROM (
    SELECT *, json_type(record, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT arrival, appended_at, record, unnest(json_keys(record)) AS field FROM ingest_records))
GROUP BY ALL
