WITH matches AS (
    SELECT pattern, n_requests, path, count(*) OVER (PARTITION BY pattern) AS n_paths
    FROM (SELECT path AS pattern, count(*) AS n_requests FROM replays WHERE contains(path, '*') GROUP BY ALL)
    JOIN (SELECT owner AS path FROM first_targets)
        ON regexp_full_match(path, replace(regexp_escape(pattern), '\*', '[^/]*'))
)
SELECT pattern,
    row_number() OVER (PARTITION BY pattern ORDER BY rating DESC NULLS LAST, path, source DESC, row_pos,
        record_pos)::INT AS rank_no,
    n_requests, n_paths, path, place_link, name, rating
FROM matches JOIN (SELECT * EXCLUDE (rank_no) FROM records WHERE source <> 'ingest') ON owner = path
QUALIFY rank_no <= 5
