WITH failures AS (
    SELECT started_at, coalesce(ended_at, 'infinity') AS ended_at FROM store_outages
    WHERE error_code IS DISTINCT FROM '404'
),
recoveries AS (
    SELECT ended_at AS back_at FROM failures f WHERE isfinite(ended_at)
        AND NOT EXISTS (FROM failures o WHERE f.ended_at >= o.started_at AND f.ended_at < o.ended_at)
),
queued AS (
    SELECT *, (SELECT min(back_at) FROM recoveries WHERE back_at > appended_at) AS due_at FROM probes
    WHERE probe_key IS NOT NULL AND EXISTS (FROM failures WHERE appended_at >= started_at AND appended_at < ended_at)
)
SELECT msg_partition, msg_offset, due_at,
    CASE WHEN NOT is_due THEN 'pending' WHEN is_listed THEN 'exists' ELSE 'not exist' END AS status,
    is_due::BIGINT AS n_replies
FROM (SELECT *, (due_at <= (SELECT max(appended_at) FROM probes)) IS TRUE AS is_due FROM queued)
