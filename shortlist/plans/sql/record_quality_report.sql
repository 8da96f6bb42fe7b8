WITH fields(field, lowest, highest) AS (
    VALUES ('name', NULL, NULL), ('full_address', NULL, NULL), ('website', NULL, NULL), ('reviews_link', NULL, NULL),
        ('type', NULL, NULL), ('place_link', NULL, NULL), ('rating', 1, 5), ('latitude', -90, 90),
        ('longitude', -180, 180)
)
SELECT source, field, count(owner) AS n_records, count(owner) - count(value) AS n_missing,
    count(value) FILTER (if(lowest IS NULL, regexp_full_match(value, '[\t-\r\x1c-\x1f\x85\pZ]*'), number IS NULL))
        AS n_malformed,
    count(*) FILTER (number NOT BETWEEN lowest AND highest) AS n_out_of_range
FROM (
    SELECT source, field, lowest, highest, owner, record ->> field AS value,
        CASE field WHEN 'rating' THEN rating WHEN 'latitude' THEN latitude WHEN 'longitude' THEN longitude END AS number
    FROM (SELECT unnest(['ingest', 'store', 'archive']) AS source, * FROM fields) LEFT JOIN records USING (source))
GROUP BY ALL
