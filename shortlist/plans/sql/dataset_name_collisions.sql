SELECT dataset_name, folded_name, count(*) OVER (PARTITION BY folded_name) AS n_names, last_written,
    row_number() OVER (PARTITION BY folded_name ORDER BY last_written DESC, dataset_name) = 1 AS is_newest
FROM written_names JOIN cleaned ON text = dataset_name QUALIFY n_names > 1
