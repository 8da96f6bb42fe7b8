SELECT dataset_name,
    row_number() OVER (PARTITION BY dataset_name ORDER BY rating_text DESC NULLS LAST, row_pos, record_pos)::INT
        AS rank_no,
    place_link, name, rating_text, numeric_rank
FROM (SELECT * EXCLUDE (rank_no), rank_no::BIGINT AS numeric_rank, record ->> 'rating' AS rating_text
    FROM store_records)
QUALIFY rank_no <= 5
