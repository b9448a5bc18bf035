SELECT vehicleFactory, vin, day_of_year, max(max_cell_mv - min_cell_mv) AS max_spread_mv,
       count(*) FILTER (WHERE max_cell_mv - min_cell_mv > 300) AS rows_over, count(*) AS rows_checked
FROM dwd_records WHERE max_cell_mv IS NOT NULL AND min_cell_mv IS NOT NULL
GROUP BY vehicleFactory, vin, day_of_year HAVING count(*) FILTER (WHERE max_cell_mv - min_cell_mv > 300) > 0
