SELECT topic, partition_id, msg_offset, msg_key, value, arrival_ts, reason
FROM decoded_messages WHERE reason IS NOT NULL
