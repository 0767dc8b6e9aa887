-- Each rule version with [valid_from, valid_to): the snapshot row (last by id) from the start,
-- each after image from its arrival until the next change of the same name.
WITH changes AS (
    SELECT 0::BIGINT AS seq, id AS id_order, event_name, ta_format, NULL::TIMESTAMPTZ AS valid_from FROM rule_snapshot
    UNION ALL
    SELECT seq, 0::BIGINT, json_extract_string(value, '$.after.event_name'), json_extract_string(value, '$.after.ta_format'), arrived_at
    FROM rule_binlog
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.after') = 'OBJECT'
), versions AS (
    SELECT * FROM changes
    WHERE event_name IS NOT NULL
    QUALIFY seq > 0 OR row_number() OVER (PARTITION BY event_name, seq ORDER BY id_order DESC) = 1
)
SELECT event_name, seq, ta_format, valid_from,
       lead(valid_from) OVER (PARTITION BY event_name ORDER BY seq) AS valid_to
FROM versions
