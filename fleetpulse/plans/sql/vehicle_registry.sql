WITH plain AS (SELECT * REPLACE (upper(trim(vin, ' ')) AS vin) FROM sightings),
good AS (SELECT * FROM plain WHERE regexp_full_match(vin, '[A-HJ-NPR-Z0-9]{17}')),
ranked AS (
  SELECT vin, vehicleFactory, row_number() OVER (PARTITION BY vin ORDER BY count(*) DESC, vehicleFactory) AS place
  FROM good WHERE vehicleFactory IS NOT NULL GROUP BY vin, vehicleFactory)
SELECT vin, any_value(r.vehicleFactory) AS vehicleFactory, count(DISTINCT good.vehicleFactory) AS factories,
       min(seen) AS first_seen, max(seen) AS last_seen, bool_or(stage = 'bus') AS on_bus, bool_or(stage = 'ods') AS in_ods,
       bool_or(stage = 'dwd') AS in_dwd, bool_or(stage = 'alarm') AS in_alarm
FROM good LEFT JOIN (SELECT * FROM ranked WHERE place = 1) r USING (vin) GROUP BY vin
