SELECT topic, date_trunc('hour', arrival_ts) AS window_start, count(*) AS messages,
       coalesce(sum(strlen(value)), 0) AS payload_bytes,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejects,
       count(*) FILTER (WHERE msg_key IS NULL) AS keyless
FROM decoded_messages GROUP BY topic, date_trunc('hour', arrival_ts)
