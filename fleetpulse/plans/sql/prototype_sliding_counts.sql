WITH m AS (
  SELECT *, CAST(floor(epoch_us(arrival_ts) / 10000000) AS BIGINT) * 10 AS b FROM decoded_messages
  WHERE reason IS NULL AND regexp_full_match(topic, 'ods-.*')
    AND ctime_epoch > CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) - 20),
w AS (SELECT vehicleFactory, vin, make_timestamp((b - k * 10 + 40) * 1000000) AS wend FROM m, range(0, 4) r(k)),
c AS (SELECT vehicleFactory, wend, count(DISTINCT vin) + max(CASE WHEN vin IS NULL THEN 1 ELSE 0 END) AS n
      FROM w GROUP BY vehicleFactory, wend)
SELECT vehicleFactory, n AS "count", strftime(wend, '%Y-%m-%d %H:%M:%S') AS ctime FROM c
QUALIFY row_number() OVER (PARTITION BY vehicleFactory ORDER BY wend) > 3
