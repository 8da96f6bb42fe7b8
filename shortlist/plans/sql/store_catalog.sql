SELECT dataset_name, count(*) AS n_objects, count(*) FILTER (is_data_file) AS n_data_files,
    coalesce(sum(size_bytes) FILTER (is_data_file), 0)::BIGINT AS data_bytes, max(last_modified) AS last_modified,
    CASE WHEN n_data_files = 0 THEN 'no_data' WHEN bool_or(rest = '_SUCCESS') THEN 'complete' ELSE 'unmarked' END
        AS state,
    bool_or(starts_with(rest, '_temporary/')) AS has_leftovers
FROM folder_keys GROUP BY dataset_name
