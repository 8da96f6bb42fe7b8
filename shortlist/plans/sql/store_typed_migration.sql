SELECT dataset_name, n_rows, n_records, count(rating) AS n_rated, sum(rating) AS rating_sum,
    count(record ->> 'rating') + count(record ->> 'latitude') + count(record ->> 'longitude')
        - count(rating) - count(latitude) - count(longitude) AS n_unconverted
FROM datasets LEFT JOIN store_records USING (dataset_name) GROUP BY ALL
