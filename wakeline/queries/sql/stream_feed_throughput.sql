WITH windowed AS (
    SELECT *, unnest([0, 1]) AS back FROM @parsed(feed_lines)
)
SELECT feed, make_timestamptz((epoch_us(received_at) // 300000000 - back) * 300000000) AS window_start,
       count(*) AS line_count, count(reason) AS invalid_lines,
       count(DISTINCT mmsi) FILTER (reason IS NULL) AS vessels
FROM windowed GROUP BY ALL
