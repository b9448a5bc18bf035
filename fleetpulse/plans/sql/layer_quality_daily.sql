SELECT sourceType, vehicleFactory, day_of_year,
       count(*) FILTER (WHERE day_of_year <> CAST(ctime AS DATE)) AS misfiled,
       CASE WHEN sourceType = 'alarm' THEN NULL ELSE count(*) FILTER (WHERE epoch_us(ctime) - epoch_us(load_ts) > 60000000) END AS future,
       CASE WHEN sourceType = 'alarm' THEN NULL ELSE count(*) FILTER (WHERE epoch_us(load_ts) - epoch_us(ctime) > 3600000000) END AS late
FROM layer_rows GROUP BY sourceType, vehicleFactory, day_of_year
