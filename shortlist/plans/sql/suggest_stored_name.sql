SELECT clean_name, n_probes, count(*) AS n_candidates,
    first(dataset_name ORDER BY written_at DESC, dataset_name) AS suggestion
FROM (
    SELECT clean_name, count(*) AS n_probes FROM probes
    WHERE clean_name IS NOT NULL AND clean_name NOT IN (SELECT dataset_name FROM datasets) GROUP BY ALL
) JOIN datasets ON length(dataset_name) BETWEEN length(clean_name) - 1 AND length(clean_name) + 1
-- The shorter name's letters around the edit are the longer one's.
WHERE list_bool_or([
    left(clean_name, before) = left(dataset_name, before)
        AND right(clean_name, greatest(length(clean_name), length(dataset_name)) - before - 1)
            = right(dataset_name, greatest(length(clean_name), length(dataset_name)) - before - 1)
    FOR before IN range(greatest(length(clean_name), length(dataset_name)))])
GROUP BY ALL
