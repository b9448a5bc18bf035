SELECT vehicleFactory, sourceType, max(poll_time) AS poll_time, arg_max(ctime, poll_time) AS ctime,
       arg_max(diffMinutes, poll_time) AS diffMinutes, date_sub('minute', max(poll_time), TIMESTAMP '2025-06-08 00:10:00') AS missing_minutes
FROM poll_history WHERE poll_time <= TIMESTAMP '2025-06-08 00:10:00'
GROUP BY vehicleFactory, sourceType
