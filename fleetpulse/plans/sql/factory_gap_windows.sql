WITH w AS (SELECT DISTINCT vehicleFactory, date_trunc('minute', arrival_ts) AS ws FROM monitored_messages),
n AS (SELECT vehicleFactory, ws, lead(ws) OVER (PARTITION BY vehicleFactory ORDER BY ws) AS nx FROM w)
SELECT vehicleFactory, ws + INTERVAL 60 SECOND AS gap_start, nx AS gap_end,
       (epoch_us(nx) - epoch_us(ws)) // 60000000 - 1 AS missing_windows
FROM n WHERE nx IS NOT NULL AND (epoch_us(nx) - epoch_us(ws)) // 60000000 - 1 >= 10
