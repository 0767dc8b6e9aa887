-- After images of change records that parse as JSON objects with an object "after" member.
SELECT seq,
       json_extract_string(value, '$.after.event_name') AS event_name,
       json_extract_string(value, '$.after.ta_format') AS ta_format
FROM rule_binlog
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.after') = 'OBJECT'
