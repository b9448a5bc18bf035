WITH positions AS (
  SELECT topic, value, partition_id, msg_offset, min(arrival_ts) AS a0, max(arrival_ts) AS a1
  FROM telemetry_messages WHERE value IS NOT NULL AND length(value) > 0
  GROUP BY topic, value, partition_id, msg_offset)
SELECT topic, value, count(*) AS copies, min(a0) AS first_arrival, max(a1) AS last_arrival
FROM positions GROUP BY topic, value HAVING count(*) >= 2
