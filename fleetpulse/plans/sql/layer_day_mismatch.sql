SELECT sourceType, vehicleFactory, vin, ctime, day_of_year, load_ts FROM layer_rows
WHERE day_of_year <> CAST(ctime AS DATE)
