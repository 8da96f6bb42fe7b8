SELECT prefix, (length(prefix) - length(replace(prefix, '/', '')))::INT AS depth, count(*) AS n_objects,
    sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (size_bytes = 0) AS n_empty,
    max(last_modified) AS last_modified
FROM (SELECT *, left(object_key, unnest(range(length(object_key) + 1))) AS prefix FROM store_objects)
WHERE prefix = '' OR ends_with(prefix, '/') GROUP BY prefix
