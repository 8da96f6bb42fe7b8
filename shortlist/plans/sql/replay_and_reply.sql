SELECT msg_partition, msg_offset, path, len(names)::INT AS n_results, names, ratings,
    to_json({processed_info: 'Data from ' || path || ' processed successfully', processed_data: json_rows})::VARCHAR
        AS reply
FROM replays JOIN first_targets ON owner = path WHERE has_data
