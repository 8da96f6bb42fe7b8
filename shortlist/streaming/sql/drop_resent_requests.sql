SELECT msg_partition, msg_offset, appended_at, client_id, n_bytes
FROM messages WHERE topic = 'listing_requests'
QUALIFY (appended_at - lag(appended_at) OVER (PARTITION BY client_id, sent_at, msg_value ORDER BY arrival)
    <= INTERVAL 60 SECOND) IS NOT TRUE
