WITH candidates AS (
    SELECT * FROM archived_payloads WHERE dataset_name IS NOT NULL AND data IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
SELECT dataset_name,
    CASE WHEN d.written_at IS NULL THEN 'inserted' WHEN fetched_at > d.written_at THEN 'replaced' ELSE 'kept' END
        AS action,
    if(action = 'kept', NULL, c.snapshot_id) AS snapshot_id,
    if(action = 'kept', d.written_at, fetched_at) AS written_at,
    if(action = 'kept', d.n_records, len(data)) AS n_records
FROM datasets d FULL JOIN candidates c USING (dataset_name)
