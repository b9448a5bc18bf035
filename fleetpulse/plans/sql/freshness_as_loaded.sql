SELECT p AS poll_time, vehicleFactory, sourceType, max(ctime) AS ctime,
       date_sub('minute', max(ctime), p) AS diffMinutes, count(*) AS seen_rows
FROM (SELECT unnest(generate_series(TIMESTAMP '2025-06-02 00:01:00', TIMESTAMP '2025-06-09 00:00:00', INTERVAL 1 MINUTE)) AS p) polls
JOIN layer_rows ON layer_rows.day_of_year = CAST(p AS DATE) AND layer_rows.ctime <= p AND layer_rows.load_ts <= p
WHERE vehicleFactory IS NOT NULL AND sourceType IN ('ods', 'dwd')
GROUP BY p, vehicleFactory, sourceType
