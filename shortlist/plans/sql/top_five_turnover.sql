WITH tops AS (
    SELECT snapshot_id, list_distinct(place_links) AS members, place_links[1] AS leader
    FROM archived_payloads JOIN answers ON source = 'archive' AND owner = file_path
)
SELECT p.snapshot_id, previous_id, dataset_name, len(list_intersect(new.members, old.members))::INT AS n_stayed,
    len(new.members)::INT - n_stayed AS n_entered, len(old.members)::INT - n_stayed AS n_left,
    new.leader IS DISTINCT FROM old.leader AS leader_changed
FROM snapshot_pairs p JOIN tops new ON new.snapshot_id = p.snapshot_id JOIN tops old ON old.snapshot_id = previous_id
