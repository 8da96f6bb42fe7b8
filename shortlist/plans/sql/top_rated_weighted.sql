SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY score DESC, record_pos)::INT AS rank_no,
    place_link, name, rating, review_count, score
FROM (
    SELECT * EXCLUDE (rank_no), greatest(review_count, 0) AS reviews,
        (reviews * rating + 20 * (SELECT avg(rating) FROM archive_records
            WHERE rating BETWEEN 1 AND 5)) / (reviews + 20) AS score
    FROM sightings WHERE rating BETWEEN 1 AND 5)
QUALIFY rank_no <= 5
