SELECT poll_time, vehicleFactory, sourceType, ctime, diffMinutes FROM poll_history
