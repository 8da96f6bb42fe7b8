SELECT *, n_hits / n_probes AS hit_rate, sum(n_hits) OVER week / sum(n_probes) OVER week AS week_hit_rate
FROM (
    SELECT appended_at::DATE AS probe_date, count(*) AS n_probes, count(*) FILTER (is_hit) AS n_hits,
        count(DISTINCT clean_name) AS n_names
    FROM live_probes GROUP BY ALL)
WINDOW week AS (ORDER BY probe_date RANGE INTERVAL 6 DAY PRECEDING)
