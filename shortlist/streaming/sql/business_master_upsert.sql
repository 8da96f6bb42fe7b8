SELECT name, full_address, website, reviews_link, type, place_link, rating, latitude, longitude,
    coalesce(appended_at, fetched_at) AS seen_at,
    CASE WHEN source = 'archive' THEN 'archive' WHEN place_link IN (SELECT place_link FROM businesses) THEN 'both'
        ELSE 'ingest' END AS origin
FROM (FROM businesses UNION ALL BY NAME FROM ingest_records WHERE place_link IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY place_link ORDER BY arrival DESC NULLS LAST, row_pos DESC, record_pos DESC) = 1
