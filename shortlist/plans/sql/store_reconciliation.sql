SELECT dataset_name,
    CASE WHEN coalesce(n_files, 0) = 0 THEN if(d.n_rows IS NULL, 'debris', 'unlisted')
        WHEN d.n_rows IS NULL THEN 'no_rows' WHEN NOT has_data THEN 'no_data' END AS problem,
    coalesce(n_files, 0) AS n_data_files, coalesce(d.n_rows, 0) AS n_rows
FROM (SELECT dataset_name, count(*) FILTER (is_data_file) AS n_files FROM folder_keys GROUP BY ALL)
FULL JOIN datasets d USING (dataset_name) WHERE problem IS NOT NULL
