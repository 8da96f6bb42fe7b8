WITH RECURSIVE identities AS (
    SELECT place_link, nullif(folded, '') AS name, nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS phone
    FROM businesses LEFT JOIN cleaned ON text = name
),
matches AS (
    SELECT place_link, other_link
    FROM identities a JOIN distances USING (place_link)
    JOIN (SELECT place_link AS other_link, name, phone FROM identities) b USING (other_link)
    WHERE distance_m <= 100 AND (a.name = b.name OR a.phone = b.phone)
),
reached(place_link, link) AS (
    SELECT place_link, place_link FROM businesses
    UNION SELECT other_link, link FROM reached JOIN matches USING (place_link) WHERE link < other_link
)
SELECT place_link, min(link) AS group_link, count(*) OVER (PARTITION BY min(link)) AS group_size FROM reached
GROUP BY place_link
