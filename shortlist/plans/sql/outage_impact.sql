SELECT outage_id, if(error_code = '404', 'not exist', 'error') AS answered_as, count(msg_offset) AS n_probes,
    count(DISTINCT client_id) AS n_clients, count(*) FILTER (is_listed) AS n_hidden
FROM store_outages LEFT JOIN (SELECT * FROM probes WHERE text <> '')
    ON appended_at >= started_at AND appended_at < coalesce(ended_at, 'infinity')
GROUP BY ALL
