SELECT strftime(poll_time, '%Y-%m-%d %H:%M:%S') AS processTime, vehicleFactory, sourceType,
       strftime(ctime, '%Y-%m-%d %H:%M:%S') AS ctime, diffMinutes
FROM poll_history
