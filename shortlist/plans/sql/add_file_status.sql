SELECT snapshot_id, dataset_name, fetched_at, if(is_listed, 'exists', 'not exist') AS file_status
FROM archived_payloads LEFT JOIN cleaned ON text = dataset_name LEFT JOIN probed_keys USING (probe_key)
