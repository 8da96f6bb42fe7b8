SELECT snapshot_id, place_link, previous_id,
    CASE WHEN old.place_link IS NULL THEN 'added' WHEN new.place_link IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    list_filter([
        if(old.name IS DISTINCT FROM new.name, 'name', NULL),
        if(old.full_address IS DISTINCT FROM new.full_address, 'full_address', NULL),
        if(old.website IS DISTINCT FROM new.website, 'website', NULL),
        if(old.reviews_link IS DISTINCT FROM new.reviews_link, 'reviews_link', NULL),
        if(old.type IS DISTINCT FROM new.type, 'type', NULL),
        if(old.place_link IS DISTINCT FROM new.place_link, 'place_link', NULL),
        if(old.rating IS DISTINCT FROM new.rating, 'rating', NULL),
        if(old.latitude IS DISTINCT FROM new.latitude, 'latitude', NULL),
        if(old.longitude IS DISTINCT FROM new.longitude, 'longitude', NULL)
    ], lambda field: field IS NOT NULL AND old.place_link = new.place_link) AS changed_fields,
    old.rating AS old_rating, new.rating AS new_rating
FROM (SELECT p.snapshot_id, previous_id, s.* EXCLUDE (snapshot_id) FROM snapshot_pairs p
    JOIN sightings s ON s.snapshot_id = previous_id) old
FULL JOIN (SELECT previous_id, s.* FROM snapshot_pairs JOIN sightings s USING (snapshot_id)) new
    USING (snapshot_id, previous_id, place_link)
WHERE change <> 'changed' OR len(changed_fields) > 0
