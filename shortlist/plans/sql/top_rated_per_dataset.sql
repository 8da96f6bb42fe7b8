SELECT source, owner AS path, rank_no,
    name, full_address, website, reviews_link, type, place_link, rating, latitude, longitude
FROM records WHERE source <> 'ingest' AND rank_no <= 5
