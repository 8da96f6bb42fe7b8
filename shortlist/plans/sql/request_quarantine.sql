SELECT msg_partition, msg_offset, 'empty' AS reason, n_bytes FROM routed WHERE route = 'reject'
UNION ALL
SELECT msg_partition, msg_offset, if(dataset_name IS NULL, 'no_name', 'no_data'), n_bytes
FROM envelopes WHERE dataset_name IS NULL OR NOT has_data
UNION ALL
SELECT msg_partition, msg_offset, if(has_data IS NULL, 'not_found', 'unreadable'), n_bytes
FROM served WHERE has_data IS NOT TRUE
