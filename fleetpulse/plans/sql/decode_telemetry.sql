SELECT topic, partition_id, msg_offset, arrival_ts, vehicleFactory, vin, ctime_epoch
FROM decoded_messages WHERE reason IS NULL
