SELECT DISTINCT topic, partition_id, msg_offset, msg_key, value, arrival_ts FROM telemetry_messages
