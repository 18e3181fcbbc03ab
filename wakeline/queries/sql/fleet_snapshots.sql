WITH hours AS (
    SELECT *, make_timestamptz((epoch_us(ts) // 3600000000 + unnest(range(4))) * 3600000000) AS snapshot_ts
    FROM @stored
)
SELECT snapshot_ts, mmsi, seq, latitude, longitude, is_pause, @micros(ts, snapshot_ts) // 1000000 AS age_s
FROM hours WHERE snapshot_ts BETWEEN ts AND ts + INTERVAL 135 MINUTE
QUALIFY ts = max(ts) OVER (PARTITION BY mmsi, snapshot_ts)
