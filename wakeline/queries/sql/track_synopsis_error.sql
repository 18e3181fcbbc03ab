WITH marked AS (
    SELECT *, CASE WHEN is_pause OR is_speed_change OR is_turn OR ts IN (min(ts) OVER session, max(ts) OVER session)
                   THEN {'ts': ts, 'latitude': latitude, 'longitude': longitude} END AS critical
    FROM @stored
    WINDOW session AS (PARTITION BY mmsi, session_start)
), framed AS (
    SELECT *, max(critical) OVER (PARTITION BY mmsi ORDER BY ts) AS a,
           min(critical) OVER (PARTITION BY mmsi ORDER BY ts DESC) AS b
    FROM marked
), rebuilt AS (
    SELECT *, @micros(a.ts, ts) / greatest(@micros(a.ts, b.ts), 1) AS part, b.longitude - a.longitude AS eastward,
           a.latitude + (b.latitude - a.latitude) * part AS new_latitude,
           a.longitude + @short_way(eastward) * part AS new_longitude
    FROM framed
), errors AS (
    SELECT *, @metres(latitude, longitude, new_latitude, new_longitude) AS error_m FROM rebuilt
)
SELECT mmsi, session_start, count(*) AS fixes, count(critical) AS critical_fixes,
       sqrt(avg(error_m * error_m)) AS rms_error_m, max(error_m) AS max_error_m
FROM errors GROUP BY ALL
