SELECT msg_partition, msg_offset, row_pos::INT AS row_pos, record_pos::INT AS record_pos, dataset_name,
    name, full_address, website, reviews_link, type, place_link, rating, latitude, longitude
FROM ingest_records
