SELECT dataset_name, min(appended_at) AS started_at, max(appended_at) AS ended_at, count(*) AS n_ingests,
    count(DISTINCT client_id) AS n_clients, sum(n_bytes)::BIGINT AS n_bytes
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (PARTITION BY dataset_name ORDER BY arrival) AS burst
    FROM (SELECT *, appended_at - lag(appended_at) OVER (PARTITION BY dataset_name ORDER BY arrival) AS gap
        FROM ingests))
GROUP BY dataset_name, burst HAVING n_ingests > 1
