WITH latest AS (
    SELECT place_link, last(rating ORDER BY arrival, row_pos, record_pos) AS latest
    FROM ingest_records WHERE rating BETWEEN 1 AND 5 GROUP BY place_link
)
SELECT dataset_name, list(place_link ORDER BY rank_no)[1:5] AS old_links,
    list(place_link ORDER BY coalesce(latest, rating) DESC NULLS LAST, row_pos, record_pos)[1:5] AS new_links
FROM store_records LEFT JOIN latest USING (place_link) ANTI JOIN ingests USING (dataset_name)
GROUP BY dataset_name HAVING old_links IS DISTINCT FROM new_links
