WITH e AS (
  SELECT * FROM monitored_messages
  WHERE ctime_epoch <> 0 AND ctime_epoch <= CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) + 300),
w AS (SELECT *, max(ctime_epoch) OVER (ORDER BY epoch_us(arrival_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM e),
k AS (SELECT * FROM w WHERE seen IS NULL OR ctime_epoch >= seen - 600),
top AS (SELECT max(ctime_epoch) AS m FROM k)
SELECT vehicleFactory, make_timestamp((ctime_epoch - ctime_epoch % 60) * 1000000) AS window_start,
       count(DISTINCT vin) + max(CASE WHEN vin IS NULL THEN 1 ELSE 0 END) AS vehicles
FROM k, top WHERE (ctime_epoch - ctime_epoch % 60) + 60 <= m - 600
GROUP BY vehicleFactory, make_timestamp((ctime_epoch - ctime_epoch % 60) * 1000000)
