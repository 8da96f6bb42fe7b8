SELECT dataset_name, count(*) AS n_replays, avg(age) AS mean_age_s, max(age) AS max_age_s,
    count(*) FILTER (age > 7 * 86400) AS n_stale
FROM replay_ages GROUP BY ALL
