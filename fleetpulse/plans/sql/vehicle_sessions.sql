WITH p AS (SELECT DISTINCT topic, partition_id, msg_offset, vin, arrival_ts FROM monitored_messages WHERE vin IS NOT NULL),
g AS (
  SELECT vin, arrival_ts,
         CASE WHEN lag(arrival_ts) OVER w IS NULL
                OR epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) > 600000000 THEN 1 ELSE 0 END AS s
  FROM p WINDOW w AS (PARTITION BY vin ORDER BY arrival_ts)),
h AS (SELECT vin, arrival_ts, sum(s) OVER (PARTITION BY vin ORDER BY arrival_ts, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT vin, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, count(*) AS messages
FROM h GROUP BY vin, sid
