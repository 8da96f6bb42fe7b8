SELECT topic, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(minutes_back) AS window_start,
    count(*) AS n_messages,
    count(DISTINCT client_id) AS n_clients, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS n_bytes
FROM (
    SELECT *, if(sent_at <= appended_at, sent_at, appended_at) AS event_time, unnest([0, 15, 30, 45]) AS minutes_back
    FROM captured)
WHERE appended_at <= event_time + INTERVAL 10 MINUTE GROUP BY ALL
