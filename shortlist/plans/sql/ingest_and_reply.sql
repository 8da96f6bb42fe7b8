SELECT msg_partition, msg_offset, dataset_name, len(names)::INT AS n_results, names, ratings,
    to_json({api_data: json_rows, additional_info: dataset_name})::VARCHAR AS reply
FROM ingests JOIN answers ON source = 'ingest' AND owner = arrival::VARCHAR
