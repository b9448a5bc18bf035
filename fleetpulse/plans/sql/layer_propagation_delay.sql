SELECT o.poll_time, o.vehicleFactory, o.ctime AS ods_ctime, d.ctime AS dwd_ctime,
       date_sub('minute', d.ctime, o.ctime) AS dwd_behind_minutes
FROM poll_history o JOIN poll_history d
  ON o.poll_time = d.poll_time AND o.vehicleFactory = d.vehicleFactory AND o.sourceType = 'ods' AND d.sourceType = 'dwd'
