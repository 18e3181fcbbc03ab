WITH minutes AS @resample_tracks, under_way AS (
    SELECT b.* FROM minutes a JOIN minutes b ON a.mmsi = b.mmsi AND b.minute_ts = a.minute_ts + INTERVAL 1 MINUTE
    WHERE @apart(a, b) > 30
), together AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.minute_ts, @apart(a, b) AS distance_m
    FROM under_way a JOIN under_way b ON a.minute_ts = b.minute_ts AND a.mmsi < b.mmsi
    WHERE distance_m <= 500
), runs AS (
    SELECT *, epoch_us(minute_ts) // 60000000
              - row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY minute_ts) AS run_no
    FROM together
)
SELECT mmsi_a, mmsi_b, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute, count(*) AS minute_count,
       avg(distance_m) AS mean_distance_m
FROM runs GROUP BY mmsi_a, mmsi_b, run_no HAVING count(*) >= 10
