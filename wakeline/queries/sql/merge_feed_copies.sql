SELECT min(seq) AS seq, arg_min(f.feed, f.seq) AS feed, mmsi, ts, latitude, longitude, count(*) AS copies,
       count(DISTINCT f.feed) AS feeds,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000 AS spread_ms
FROM @usable_fixes f
GROUP BY mmsi, ts, latitude, longitude
