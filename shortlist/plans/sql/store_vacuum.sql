SELECT dataset_name, count(*) FILTER (is_removed) AS n_removed, count(*) FILTER (NOT is_removed) AS n_kept,
    min(version_no) FILTER (NOT is_removed) AS oldest_kept, sum(n_rows) FILTER (NOT is_removed)::BIGINT AS n_rows_left,
    arg_min(n_records, version_no) FILTER (NOT is_removed) AS n_records_oldest,
    arg_max(n_records, version_no) AS n_records_current
FROM (
    SELECT *, (lead(written_at) OVER (PARTITION BY dataset_name ORDER BY version_no)
        < (SELECT max(appended_at) - INTERVAL 7 DAY FROM listing_requests)) IS TRUE AS is_removed
    FROM (
        SELECT dataset_name, row_number() OVER (PARTITION BY dataset_name ORDER BY arrival) AS version_no,
            appended_at AS written_at, n_rows, n_records
        FROM ingests
        UNION ALL SELECT dataset_name, 0, written_at, n_rows, n_records FROM datasets))
GROUP BY dataset_name
