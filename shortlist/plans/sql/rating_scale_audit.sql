SELECT msg_partition, msg_offset, r.dataset_name, client_id, count(rating)::INT AS n_rated,
    (count(*) FILTER (rating > 5))::INT AS n_above_five, max(rating) AS max_rating
FROM ingest_records r JOIN ingests USING (msg_partition, msg_offset)
GROUP BY ALL HAVING 2 * n_above_five > n_rated AND max_rating <= 10
