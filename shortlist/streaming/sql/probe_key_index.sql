SELECT probe_key, count(DISTINCT object_key) AS n_keys, max(written) AS last_written,
    (SELECT count(*) FROM probes p WHERE p.probe_key = held.probe_key) AS n_probes
FROM (
    SELECT object_key, written, left(object_key, unnest(range(14, length(object_key) + 1))) AS probe_key
    FROM (SELECT object_key, last_modified AS written FROM store_objects
        UNION ALL SELECT 'files/' || dataset_name || '.parquet/', appended_at FROM ingests)) held
WHERE starts_with(probe_key, 'files/') AND ends_with(probe_key, '.parquet') GROUP BY probe_key
