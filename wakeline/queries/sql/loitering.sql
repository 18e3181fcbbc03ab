WITH steps AS (
    SELECT *, lag(latitude) OVER session AS from_latitude, lag(longitude) OVER session AS from_longitude
    FROM @stored
    WINDOW session AS (PARTITION BY mmsi, session_start ORDER BY ts)
), windows AS (
    SELECT seq, mmsi, ts, latitude, longitude, count(*) OVER recent AS fixes,
           first({'ts': ts, 'latitude': latitude, 'longitude': longitude}) OVER recent AS origin,
           list_sum((list(@metres(from_latitude, from_longitude, latitude, longitude)) OVER recent)[2:]) AS path_m
    FROM steps
    WINDOW recent AS (PARTITION BY mmsi, session_start ORDER BY epoch_us(ts) RANGE 1800000000 PRECEDING)
)
SELECT seq, mmsi, ts, origin.ts AS window_start, fixes, path_m, @apart(origin, windows) AS direct_m
FROM windows WHERE fixes >= 5 AND path_m >= 2000 AND direct_m < path_m / 4
