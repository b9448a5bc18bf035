SELECT topic, partition_id, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(DISTINCT msg_offset) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing
FROM telemetry_messages GROUP BY topic, partition_id
