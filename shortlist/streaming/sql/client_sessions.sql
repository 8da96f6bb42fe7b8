SELECT client_id, min(appended_at) AS started_at, max(appended_at) AS ended_at,
    count(*) FILTER (topic = 'probe_requests') AS n_probes, count(*) FILTER (topic = 'listing_requests') AS n_requests
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY client_id ORDER BY appended_at) AS session
    FROM (
        SELECT *, appended_at - lag(appended_at) OVER (PARTITION BY client_id ORDER BY appended_at) AS gap
        FROM captured WHERE client_id IS NOT NULL))
GROUP BY client_id, session
