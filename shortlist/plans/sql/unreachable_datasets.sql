SELECT dataset_name, probe_key, (clean_name IN (SELECT dataset_name FROM written_names)) IS TRUE AS shadowed, n_ingests
FROM written_names JOIN cleaned ON text = dataset_name
WHERE starts_with('files/' || dataset_name || '.parquet/', probe_key) IS NOT TRUE
