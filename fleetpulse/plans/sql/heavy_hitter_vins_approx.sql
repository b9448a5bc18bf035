WITH p AS (SELECT DISTINCT topic, partition_id, msg_offset, vehicleFactory, vin FROM monitored_messages WHERE vin IS NOT NULL),
c AS (SELECT vehicleFactory, vin, count(*) AS n FROM p GROUP BY vehicleFactory, vin),
t AS (SELECT vehicleFactory, sum(n) AS total FROM c GROUP BY vehicleFactory)
SELECT c.vehicleFactory, c.vin, c.n / t.total AS share_est FROM c JOIN t USING (vehicleFactory) WHERE c.n / t.total > 0.01
