WITH latest AS (SELECT * FROM ingests QUALIFY arrival = max(arrival) OVER (PARTITION BY dataset_name))
SELECT dataset_name, source_partition, source_offset, n_rows, n_records, count(phone_number) AS n_phones
FROM (
    SELECT dataset_name, msg_partition AS source_partition, msg_offset AS source_offset, n_rows, n_records,
        'ingest' AS source, arrival::VARCHAR AS owner
    FROM latest
    UNION ALL
    SELECT dataset_name, NULL, NULL, n_rows, n_records, 'store', path FROM datasets
    ANTI JOIN latest USING (dataset_name)
) LEFT JOIN records USING (source, owner)
GROUP BY ALL
