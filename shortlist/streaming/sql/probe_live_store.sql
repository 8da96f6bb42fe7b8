SELECT msg_partition, msg_offset, if(is_hit, 'exists', 'not exist') AS status, stored_since FROM live_probes
