-- Change records that parse as JSON objects with an op, flattened.
SELECT seq,
       json_extract_string(value, '$.op') AS op,
       coalesce(json_extract(value, '$.after.id')::BIGINT, json_extract(value, '$.before.id')::BIGINT) AS source_id,
       json_extract_string(value, '$.before.event_name') AS before_name,
       json_extract_string(value, '$.after.event_name') AS event_name,
       json_extract_string(value, '$.after.ta_format') AS ta_format,
       make_timestamp(json_extract(value, '$.source.ts_ms')::BIGINT * 1000) AS commit_ts,
       arrived_at
FROM rule_binlog
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.op') IS NOT NULL
