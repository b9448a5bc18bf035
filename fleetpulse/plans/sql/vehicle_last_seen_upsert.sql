SELECT vin, vehicleFactory, arrival_ts AS last_arrival, ctime_epoch AS last_ctime_epoch, topic, partition_id, msg_offset
FROM monitored_messages WHERE vin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY arrival_ts DESC, topic DESC, partition_id DESC, msg_offset DESC) = 1
