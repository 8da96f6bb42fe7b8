SELECT msg_partition, msg_offset, dataset_name, lag(msg_partition) OVER by_name AS previous_partition,
    lag(msg_offset) OVER by_name AS previous_offset, n_records
FROM ingests LEFT JOIN (
    SELECT arrival, list((name, full_address, website, reviews_link, type, place_link, rating, latitude, longitude)
        ORDER BY row_pos, record_pos) AS content
    FROM ingest_records GROUP BY arrival
) USING (arrival)
WINDOW by_name AS (PARTITION BY dataset_name ORDER BY arrival)
QUALIFY previous_offset IS NOT NULL AND content IS NOT DISTINCT FROM lag(content) OVER by_name
