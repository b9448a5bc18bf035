WITH h AS (
  SELECT *, CAST(poll_time AS DATE) AS poll_day,
         max(diffMinutes) OVER (PARTITION BY CAST(poll_time AS DATE), vehicleFactory, sourceType) AS m
  FROM poll_history)
SELECT poll_day, vehicleFactory, sourceType, max(diffMinutes) AS max_diff_minutes,
       min(poll_time) FILTER (WHERE diffMinutes = m) AS worst_poll, count(*) AS polls_reported,
       count(*) FILTER (WHERE diffMinutes >= 30) AS polls_delayed
FROM h GROUP BY poll_day, vehicleFactory, sourceType
