WITH d AS (
  SELECT *, ctime_epoch - CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS ahead_s
  FROM decoded_messages WHERE reason IS NULL)
SELECT topic, partition_id, msg_offset, vehicleFactory, vin, ctime_epoch, arrival_ts, ahead_s FROM d WHERE ahead_s > 60
