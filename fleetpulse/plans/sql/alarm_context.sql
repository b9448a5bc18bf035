SELECT a.*, d.ctime AS detail_time, date_sub('second', d.ctime, a.alarm_time) AS age_s,
       soc, max_cell_mv, min_cell_mv, max_temp_c, min_temp_c
FROM (SELECT DISTINCT alarm_id, vin, alarm_time, alarm_type, alarm_level FROM alarm_records) a
ASOF LEFT JOIN (
  SELECT vin, ctime, min(soc) AS soc, max(max_cell_mv) AS max_cell_mv, min(min_cell_mv) AS min_cell_mv,
         max(max_temp_c) AS max_temp_c, min(min_temp_c) AS min_temp_c
  FROM dwd_records GROUP BY vin, ctime) d
ON a.vin = d.vin AND a.alarm_time >= d.ctime
