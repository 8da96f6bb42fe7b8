SELECT msg_partition, msg_offset, place_link, lag(rating) OVER in_order AS old_rating, rating AS new_rating,
    lag(appended_at) OVER in_order AS old_seen_at
FROM (
    SELECT * FROM ingest_records WHERE place_link IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY place_link, arrival ORDER BY row_pos DESC, record_pos DESC) = 1)
WINDOW in_order AS (PARTITION BY place_link ORDER BY arrival) QUALIFY round(old_rating - new_rating, 6) >= 0.5
