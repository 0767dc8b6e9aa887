-- Last rule text per event name: snapshot rows by id first, then after images by seq.
WITH changes AS (
    SELECT 0::BIGINT AS seq, id AS id_order, event_name, ta_format FROM rule_snapshot
    UNION ALL
    SELECT seq, 0::BIGINT, json_extract_string(value, '$.after.event_name'), json_extract_string(value, '$.after.ta_format')
    FROM rule_binlog
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.after') = 'OBJECT'
)
SELECT event_name, ta_format, seq AS last_seq
FROM changes
WHERE event_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_name ORDER BY seq DESC, id_order DESC) = 1
