-- Accepted messages of the monitored telemetry topics.
SELECT * FROM decoded_messages
WHERE reason IS NULL AND topic IN ('ods-realtime', 'ods-reissue', 'ods-battery', 'ods-login')
