SELECT type, row_number() OVER (PARTITION BY type ORDER BY rating DESC, review_count DESC NULLS LAST, place_link)::INT
    AS rank_no,
    place_link, name, rating, review_count, count(*) OVER (PARTITION BY type) AS n_in_type
FROM (SELECT * EXCLUDE (rank_no) FROM businesses WHERE is_rated) QUALIFY rank_no <= 5
