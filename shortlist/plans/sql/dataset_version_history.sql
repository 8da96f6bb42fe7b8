SELECT dataset_name, version_no, valid_from,
    lead(valid_from) OVER (PARTITION BY dataset_name ORDER BY version_no) AS valid_to,
    source_partition, source_offset, n_records
FROM (
    SELECT dataset_name, row_number() OVER (PARTITION BY dataset_name ORDER BY arrival) AS version_no,
        appended_at AS valid_from, msg_partition AS source_partition, msg_offset AS source_offset, n_records
    FROM ingests
    UNION ALL SELECT dataset_name, 0, written_at, NULL, NULL, n_records FROM datasets)
