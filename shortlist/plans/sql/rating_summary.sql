SELECT ['type_month', 'type', 'month', 'all'][grouping(type, fetch_month) + 1] AS level, type, fetch_month,
    count(*) AS n_records, count(DISTINCT place_link) AS n_businesses, count(valid) AS n_rated,
    avg(valid) AS mean_rating, median(valid) AS median_rating
FROM (
    SELECT *, date_trunc('month', fetched_at)::DATE AS fetch_month, if(rating BETWEEN 1 AND 5, rating, NULL) AS valid
    FROM archive_records)
GROUP BY CUBE (type, fetch_month) HAVING n_records > 0
