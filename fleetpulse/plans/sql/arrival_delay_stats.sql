WITH d AS (
  SELECT topic, vehicleFactory, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) - ctime_epoch AS delay_s
  FROM decoded_messages WHERE reason IS NULL AND ctime_epoch <> 0)
SELECT topic, vehicleFactory, count(*) AS messages, min(delay_s) AS min_delay_s, max(delay_s) AS max_delay_s,
       avg(delay_s) AS mean_delay_s, count(*) FILTER (WHERE delay_s > 300) AS late_messages,
       count(*) FILTER (WHERE delay_s < 0) AS future_messages
FROM d GROUP BY topic, vehicleFactory
