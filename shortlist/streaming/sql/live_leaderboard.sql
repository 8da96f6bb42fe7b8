SELECT type, row_number() OVER (PARTITION BY type ORDER BY rating DESC, numbers[4] DESC NULLS LAST, place_link)::INT
    AS rank_no,
    place_link, name, rating, appended_at AS seen_at
FROM (
    SELECT * EXCLUDE (rank_no) FROM ingest_records WHERE place_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_link ORDER BY arrival DESC, row_pos DESC, record_pos DESC) = 1)
WHERE rating BETWEEN 1 AND 5 QUALIFY rank_no <= 5
