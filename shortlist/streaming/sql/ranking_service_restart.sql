SELECT msg_partition, msg_offset, path[7:-9] AS dataset_name, source_partition, source_offset, n_records,
    ratings[1] AS best_rating
FROM served WHERE has_data AND source <> 'archive'
