SELECT row_number() OVER (ORDER BY count(*) DESC, clean_name)::INT AS rank_no, clean_name, count(*) AS n_probes,
    count(DISTINCT client_id) AS n_clients, max(appended_at) AS last_probed
FROM live_probes WHERE clean_name IS NOT NULL AND NOT is_listed AND first_ingest IS NULL
GROUP BY clean_name QUALIFY rank_no <= 100
