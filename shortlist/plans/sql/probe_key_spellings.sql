SELECT probe_key, sum(n)::BIGINT AS n_probes, count(text) AS n_spellings,
    first(text ORDER BY text IS NULL, n DESC, text) AS usual_spelling
FROM (SELECT probe_key, text, count(*) AS n FROM probes GROUP BY ALL) GROUP BY probe_key
