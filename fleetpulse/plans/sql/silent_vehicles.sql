WITH l AS (
  SELECT vin, max(arrival_ts) AS last_seen FROM monitored_messages
  WHERE vin IS NOT NULL AND arrival_ts <= TIMESTAMP '2025-06-08 12:00:00' GROUP BY vin)
SELECT vin, last_seen, date_sub('hour', last_seen, TIMESTAMP '2025-06-08 12:00:00') AS silent_hours
FROM l WHERE epoch_us(TIMESTAMP '2025-06-08 12:00:00') - epoch_us(last_seen) > 86400000000
