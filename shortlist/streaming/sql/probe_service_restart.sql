SELECT msg_partition, msg_offset, if(is_listed, 'exists', 'not exist') AS status,
    if(appended_at < TIMESTAMP '2025-03-17', 1, 2) AS run_no
FROM probes
