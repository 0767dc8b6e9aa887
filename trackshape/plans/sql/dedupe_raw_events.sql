-- One record per distinct body text, the first to arrive.
SELECT kafka_partition, kafka_offset, kafka_ts, value
FROM raw_events
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
