SELECT r.msg_partition, r.msg_offset, r.route, CASE WHEN r.route = 'replay' THEN r.text END AS path,
    dataset_name, payload_shape, n_rows, n_records
FROM routed r LEFT JOIN envelopes USING (arrival)
