WITH topic_lines AS (
    SELECT DISTINCT partition_no, record_offset, partition_no AS feed, decode(record_value, 'replace') AS line,
           dense_rank() OVER (ORDER BY partition_no, record_offset) AS seq
    FROM topic_records WHERE topic = 'first'
), timely AS (
    SELECT *, max(ts) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM @fixes_of_lines(topic_lines)
    QUALIFY newest IS NULL OR ts + INTERVAL $1 MINUTE > newest
)
SELECT * FROM @annotation(timely, $1)
