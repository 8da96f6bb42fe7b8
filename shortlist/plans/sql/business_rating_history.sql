SELECT place_link, period_no, rating, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY place_link ORDER BY period_no) AS valid_to, count(*) AS n_sightings
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY place_link ORDER BY fetched_at, snapshot_id) AS period_no
    FROM (
        SELECT *, row_number() OVER in_order = 1 OR rating IS DISTINCT FROM lag(rating) OVER in_order AS starts
        FROM sightings WINDOW in_order AS (PARTITION BY place_link ORDER BY fetched_at, snapshot_id)))
GROUP BY place_link, period_no, rating
