SELECT snapshot_id, record_pos::INT AS record_pos,
    row_number() OVER (ORDER BY rating DESC NULLS LAST, snapshot_id, record_pos) AS overall_pos,
    rank() OVER (ORDER BY rating DESC NULLS LAST) AS shared_rank, place_link, rating
FROM archive_records
