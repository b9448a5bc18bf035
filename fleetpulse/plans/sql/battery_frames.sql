-- Battery frames decoded from the bus, once per message position.
WITH b AS (
  SELECT DISTINCT partition_id, msg_offset, value AS v FROM telemetry_messages
  WHERE topic = 'ods-battery' AND json_valid(value) AND regexp_matches(value, '^\s*\{')),
f AS (
  SELECT partition_id, msg_offset, v,
         list_transform(list_filter(json_extract(v, '$.cellVoltages[*]'), lambda e: json_type(e) IN ('BIGINT', 'UBIGINT')), lambda e: CAST(e AS INTEGER)) AS cells,
         list_transform(list_filter(json_extract(v, '$.probeTemperatures[*]'), lambda e: json_type(e) IN ('BIGINT', 'UBIGINT')), lambda e: CAST(e AS INTEGER)) AS probes
  FROM b WHERE json_type(v, '$.vin') = 'VARCHAR' AND json_type(v, '$.cellVoltages') = 'ARRAY')
SELECT partition_id, msg_offset, json_extract_string(v, '$.vin') AS vin,
       CASE WHEN json_type(v, '$.time') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract_string(v, '$.time') AS BIGINT) * 1000) END AS frame_time,
       CAST(json_array_length(v, '$.cellVoltages') AS INTEGER) AS cell_count,
       list_max(cells) AS max_cell_mv, list_min(cells) AS min_cell_mv, list_max(cells) - list_min(cells) AS spread_mv,
       list_max(probes) AS max_probe_c, list_min(probes) AS min_probe_c,
       CASE WHEN json_type(v, '$.soc') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.soc') AS INTEGER) END AS soc,
       CASE WHEN json_type(v, '$.insulationResistance') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.insulationResistance') AS INTEGER) END AS insulation_ohm,
       CASE WHEN json_type(v, '$.current') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.current') AS INTEGER) END AS current_raw
FROM f
