SELECT mmsi, seq, feed, ts, latitude, longitude, count(*) OVER (PARTITION BY mmsi) AS fixes
FROM @mappable_fixes
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC, seq DESC) = 1
