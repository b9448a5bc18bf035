SELECT vin, count(*) AS messages, count(DISTINCT vehicleFactory) AS factories
FROM monitored_messages WHERE vin IS NOT NULL AND NOT regexp_full_match(vin, '[A-HJ-NPR-Z0-9]{17}')
GROUP BY vin
