-- Rule-table rows as change records read at first start.
SELECT id, event_name, ta_format, 'r' AS op FROM rule_snapshot
