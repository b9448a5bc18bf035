SELECT day_of_year, vehicleFactory, vin, count(*) AS ods_rows FROM ods_records o
WHERE vehicleFactory IS NOT NULL AND vin IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dwd_records d
                  WHERE d.day_of_year = o.day_of_year AND d.vehicleFactory = o.vehicleFactory AND d.vin = o.vin)
GROUP BY day_of_year, vehicleFactory, vin
