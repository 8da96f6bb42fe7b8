SELECT p.msg_partition, p.msg_offset, coalesce(r.route, 'none') AS follow_up, r.msg_partition AS request_partition,
    r.msg_offset AS request_offset
FROM probes p LEFT JOIN (FROM ingests UNION ALL BY NAME FROM replays) r
    ON r.client_id = p.client_id AND r.path = 'store/' || clean_name || '.parquet'
    AND r.appended_at BETWEEN p.appended_at AND p.appended_at + INTERVAL 10 MINUTE
WHERE p.client_id IS NOT NULL AND clean_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.arrival ORDER BY r.arrival) = 1
