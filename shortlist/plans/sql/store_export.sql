WITH latest AS (SELECT * FROM ingests QUALIFY arrival = max(arrival) OVER (PARTITION BY dataset_name)),
final AS (
    SELECT dataset_name, pages, n_rows, n_records, 'ingest' AS source, arrival::VARCHAR AS owner FROM latest
    UNION ALL
    SELECT dataset_name, pages, n_rows, n_records, 'store', path
    FROM datasets JOIN (
        SELECT dataset_name, list(to_json(struct_pack(status, parameters, data)) ORDER BY row_id) AS pages
        FROM stored_payloads GROUP BY ALL
    ) USING (dataset_name) ANTI JOIN latest USING (dataset_name)
),
rating_types AS (
    SELECT source, owner,
        count(*) FILTER (json_type(record, '$.rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS n_numbers,
        count(*) FILTER (json_type(record, '$.rating') = 'VARCHAR') AS n_strings
    FROM given_records GROUP BY ALL
)
SELECT dataset_name, json_object('additional_info', dataset_name, 'api_data', pages)::VARCHAR AS envelope,
    n_rows, n_records, coalesce(n_numbers, 0) AS n_number_ratings, coalesce(n_strings, 0) AS n_string_ratings
FROM final LEFT JOIN rating_types USING (source, owner)
