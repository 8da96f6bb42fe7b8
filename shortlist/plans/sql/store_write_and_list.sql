SELECT dataset_name, path, 'files/' || dataset_name || '.parquet' AS folder_key, n_rows FROM datasets
