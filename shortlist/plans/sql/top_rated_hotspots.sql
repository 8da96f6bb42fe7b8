WITH RECURSIVE best AS (SELECT place_link FROM businesses WHERE is_located AND rating BETWEEN 4.5 AND 5),
neighbours AS (
    SELECT place_link, other_link FROM distances
    WHERE distance_m <= 400 AND place_link IN (FROM best) AND other_link IN (FROM best)
),
counted AS (SELECT place_link, count(*) AS n_neighbours, n_neighbours >= 4 AS is_core FROM neighbours
    GROUP BY place_link),
-- Labels spread from cores to all their neighbours, but only cores pass them on.
reached(place_link, link) AS (
    SELECT place_link, place_link FROM counted WHERE is_core
    UNION SELECT other_link, link FROM reached JOIN counted USING (place_link) JOIN neighbours USING (place_link)
    WHERE is_core
)
SELECT place_link, n_neighbours,
    CASE WHEN is_core THEN 'core' WHEN min(link) IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    min(link) AS hotspot
FROM counted LEFT JOIN reached USING (place_link) GROUP BY place_link, n_neighbours, is_core
