SELECT from_y, from_x, to_y, to_x, count(*) AS trip_count, count(DISTINCT mmsi) AS vessels,
       list(duration_s ORDER BY duration_s)[(count(*) + 1) // 2] AS median_duration_s, avg(path_m) AS mean_path_m
FROM @trips WHERE (from_y, from_x) <> (to_y, to_x)
GROUP BY from_y, from_x, to_y, to_x
