SELECT msg_partition, msg_offset, probe_key,
    CASE WHEN probe_key IS NULL THEN 'not exist'
        WHEN count(outage_id) FILTER (error_code IS DISTINCT FROM '404') > 0 THEN 'error'
        WHEN count(outage_id) = 0 AND is_listed THEN 'exists' ELSE 'not exist' END AS status
FROM probes LEFT JOIN store_outages ON appended_at >= started_at AND appended_at < coalesce(ended_at, 'infinity')
GROUP BY msg_partition, msg_offset, probe_key, is_listed
