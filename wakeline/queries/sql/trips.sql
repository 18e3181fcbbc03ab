WITH steps AS (
    SELECT *, lag(latitude) OVER track AS from_latitude, lag(longitude) OVER track AS from_longitude
    FROM @stored
    WINDOW track AS (PARTITION BY mmsi ORDER BY ts)
), passages AS (
    SELECT end_seq AS depart_seq, lead(start_seq) OVER stops AS arrive_seq, mmsi, stop_end AS depart_ts,
           lead(stop_start) OVER stops AS arrive_ts
    FROM @stop_episodes
    WINDOW stops AS (PARTITION BY mmsi ORDER BY stop_start)
)
SELECT depart_seq, arrive_seq, p.mmsi, depart_ts, arrive_ts, count(*) AS fixes,
       @micros(depart_ts, arrive_ts) // 1000000 AS duration_s,
       sum(@metres(from_latitude, from_longitude, latitude, longitude)) FILTER (ts > depart_ts) AS path_m,
       arg_min(cell_y, ts) AS from_y, arg_min(cell_x, ts) AS from_x,
       arg_max(cell_y, ts) AS to_y, arg_max(cell_x, ts) AS to_x
FROM passages p JOIN steps s ON s.mmsi = p.mmsi AND ts BETWEEN depart_ts AND arrive_ts
GROUP BY depart_seq, arrive_seq, p.mmsi, depart_ts, arrive_ts
HAVING count(DISTINCT session_start) = 1
