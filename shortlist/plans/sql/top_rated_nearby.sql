SELECT d.snapshot_id, row_number() OVER (centre ORDER BY rating DESC, distance_m, other_link)::INT AS rank_no,
    other_link AS place_link, name, rating, distance_m, count(*) OVER centre AS n_in_range
FROM distances d JOIN (SELECT * EXCLUDE (rank_no) FROM businesses WHERE is_rated) b ON b.place_link = other_link
WHERE d.snapshot_id IS NOT NULL AND distance_m <= 2000
WINDOW centre AS (PARTITION BY d.snapshot_id) QUALIFY rank_no <= 5
