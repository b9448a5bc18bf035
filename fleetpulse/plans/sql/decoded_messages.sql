-- Decoded bus messages with the decoder's reject reason (NULL when accepted),
-- stated in DuckDB SQL over the table telemetry_messages.
WITH objects AS (
  SELECT m.*, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END AS v
  FROM telemetry_messages m
),
typed AS (
  SELECT o.*, v IS NOT NULL AS is_object,
         json_type(v, '$.vehicleFactory') AS ft,
         json_type(v, '$.vin') AS vt,
         json_type(v, '$.year') AS t1, json_extract_string(v, '$.year') AS s1,
         json_type(v, '$.month') AS t2, json_extract_string(v, '$.month') AS s2,
         json_type(v, '$.day') AS t3, json_extract_string(v, '$.day') AS s3,
         json_type(v, '$.hours') AS t4, json_extract_string(v, '$.hours') AS s4,
         json_type(v, '$.minutes') AS t5, json_extract_string(v, '$.minutes') AS s5,
         json_type(v, '$.seconds') AS t6, json_extract_string(v, '$.seconds') AS s6
  FROM objects o
),
parts AS (
  SELECT *,
    list_transform([[t1, s1], [t2, s2], [t3, s3], [t4, s4], [t5, s5], [t6, s6]],
      lambda x: CASE WHEN x[1] IS NULL OR x[1] = 'NULL' THEN 0
                WHEN x[1] IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(x[2] AS BIGINT)
                WHEN x[1] = 'VARCHAR' AND regexp_full_match(x[2], '[+-]?[0-9]+') THEN TRY_CAST(x[2] AS BIGINT)
                ELSE -999999999999 END) AS pv
  FROM typed
),
reasoned AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN regexp_full_match(value, '\s*') THEN 'empty'
         WHEN NOT is_object THEN 'bad_json'
         WHEN ft IS NULL OR ft NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'no_factory'
         WHEN list_contains(pv, -999999999999) THEN 'bad_part'
    END AS reason
  FROM parts
)
SELECT topic, partition_id, msg_offset, msg_key, value, arrival_ts, reason,
       CASE WHEN reason IS NULL THEN json_extract_string(v, '$.vehicleFactory') END AS vehicleFactory,
       CASE WHEN reason IS NULL AND vt = 'VARCHAR' THEN json_extract_string(v, '$.vin') END AS vin,
       CASE WHEN reason IS NULL THEN
         CASE WHEN list_bool_or(list_transform(pv, lambda x: x < 0)) THEN 0
              ELSE coalesce(epoch(make_timestamp(TRY_CAST('20' || printf('%02d', pv[1]) AS BIGINT), 1, 1, 0, 0, 0)
                     + to_months(CAST(pv[2] - 1 AS INTEGER)) + to_days(CAST(pv[3] - 1 AS INTEGER))
                     + to_seconds(pv[4] * 3600 + pv[5] * 60 + pv[6]))::BIGINT, 0)
         END
       END AS ctime_epoch
FROM reasoned
