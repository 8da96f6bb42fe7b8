SELECT clean_name, count(*) AS n_probes, n_keys, first_key
FROM probes WHERE is_listed AND clean_name NOT IN (SELECT dataset_name FROM datasets WHERE has_data) GROUP BY ALL
