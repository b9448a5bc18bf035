WITH m AS (SELECT * FROM monitored_messages WHERE vin IS NOT NULL),
f AS (SELECT vin, min(arrival_ts) AS first_seen, count(*) AS messages FROM m GROUP BY vin)
SELECT f.vin, f.first_seen, min(m.vehicleFactory) AS first_factory, f.messages
FROM f JOIN m ON m.vin = f.vin AND m.arrival_ts = f.first_seen
GROUP BY f.vin, f.first_seen, f.messages
