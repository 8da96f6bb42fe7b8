SELECT msg_partition, msg_offset, rank_no, dataset_name,
    name, full_address, website, reviews_link, type, place_link, rating, latitude, longitude
FROM ingest_records WHERE rank_no <= 5
