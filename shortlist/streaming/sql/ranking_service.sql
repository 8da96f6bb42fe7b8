SELECT r.msg_partition, r.msg_offset,
    CASE WHEN has_data IS NOT TRUE THEN 'rejected' WHEN r.route = 'ingest' THEN 'ingested' ELSE 'replayed' END
        AS outcome,
    if(has_data, s.place_links, NULL) AS place_links, if(has_data, s.ratings, NULL) AS ratings
FROM routed r LEFT JOIN served s USING (arrival)
