SELECT dataset_name, greatest(written_at, used_at) AS last_used, (last_used < cutoff) IS TRUE AS expired,
    if(expired, 0, n_rows) AS n_rows_left
FROM (SELECT *, (SELECT max(appended_at) FROM listing_requests) - INTERVAL 14 DAY AS cutoff FROM datasets)
LEFT JOIN (SELECT path, max(appended_at) AS used_at FROM served GROUP BY ALL) USING (path)
