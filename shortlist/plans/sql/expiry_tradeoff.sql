SELECT max_age_hours, count(*) AS n_replays, count(*) FILTER (age > 3600 * max_age_hours) AS n_older,
    count(DISTINCT dataset_name) FILTER (age > 3600 * max_age_hours) AS n_datasets, n_older / n_replays AS older_share
FROM (SELECT *, unnest([1, 6, 24, 72, 168, 336, 720]) AS max_age_hours FROM replay_ages) GROUP BY max_age_hours
