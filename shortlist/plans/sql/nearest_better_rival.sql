WITH typed AS (SELECT * FROM businesses WHERE is_rated AND is_located AND type IS NOT NULL)
SELECT place_link, rating, coalesce(n, 0) AS n_rivals, rival_link, rival_rating, distance_m
FROM typed LEFT JOIN (
    SELECT a.place_link, count(*) OVER (PARTITION BY a.place_link) AS n, other_link AS rival_link,
        b.rating AS rival_rating, distance_m
    FROM typed a JOIN distances USING (place_link) JOIN typed b ON b.place_link = other_link
    WHERE a.type = b.type AND b.rating > a.rating
    QUALIFY row_number() OVER (PARTITION BY a.place_link ORDER BY distance_m, other_link) = 1
) USING (place_link)
