WITH p AS (SELECT DISTINCT topic, partition_id, msg_offset, vehicleFactory, vin, CAST(arrival_ts AS DATE) AS day FROM monitored_messages),
c AS (SELECT vehicleFactory, day, vin, count(*) AS n FROM p GROUP BY vehicleFactory, day, vin),
t AS (SELECT vehicleFactory, day, sum(n) AS total FROM c GROUP BY vehicleFactory, day),
r AS (SELECT *, row_number() OVER (PARTITION BY vehicleFactory, day ORDER BY n DESC, vin) AS rank FROM c WHERE vin IS NOT NULL)
SELECT r.vehicleFactory, r.day, CAST(r.rank AS INTEGER) AS rank, r.vin, r.n AS messages, r.n / t.total AS share
FROM r JOIN t ON r.vehicleFactory = t.vehicleFactory AND r.day = t.day WHERE r.rank <= 10
