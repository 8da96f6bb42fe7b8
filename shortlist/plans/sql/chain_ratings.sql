SELECT regexp_replace(regexp_replace(regexp_replace(folded, '^https?://', ''), '(?s)[/?#:].*', ''), '^www\.', '')
    AS host,
    count(*) AS n_businesses, count(*) FILTER (is_rated) AS n_rated, avg(rating) FILTER (is_rated) AS mean_rating,
    first(place_link ORDER BY rating DESC, place_link) FILTER (is_rated) AS best_place_link
FROM businesses JOIN cleaned ON text = website GROUP BY host HAVING host <> '' AND n_businesses > 1
