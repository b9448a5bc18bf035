WITH objects AS (SELECT * FROM decoded_messages WHERE reason IS NULL OR reason IN ('no_factory', 'bad_part')),
fields AS (SELECT topic, arrival_ts, value, unnest(json_keys(value)) AS field FROM objects),
typed AS (
  SELECT topic, arrival_ts, field, CASE json_type(json_extract(value, '$."' || field || '"'))
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
  FROM fields)
SELECT topic, field, json_type, count(*) AS messages, count(*) / any_value(n) AS share,
       min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen
FROM typed JOIN (SELECT topic, count(*) AS n FROM objects GROUP BY topic) USING (topic)
GROUP BY topic, field, json_type
