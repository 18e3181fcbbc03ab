SELECT topic, partition_no, lag(record_offset) OVER part + 1 AS first_missing, record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER part - 1 AS missing,
       lag(record_time) OVER part AS time_before, record_time AS time_after
FROM topic_records
WINDOW part AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing > 0
