SELECT vin, list_sort(list(DISTINCT vehicleFactory)) AS factories, count(*) AS messages
FROM monitored_messages WHERE vin IS NOT NULL
GROUP BY vin HAVING count(DISTINCT vehicleFactory) >= 2
