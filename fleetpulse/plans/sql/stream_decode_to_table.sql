SELECT DISTINCT topic, partition_id, msg_offset, arrival_ts, vehicleFactory, vin, ctime_epoch,
       CASE WHEN ctime_epoch >= 946684800 AND ctime_epoch < 4102444800
            THEN CAST(make_timestamp(ctime_epoch * 1000000) AS DATE) END AS event_date
FROM decoded_messages WHERE reason IS NULL
