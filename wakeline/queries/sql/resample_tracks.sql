WITH legs AS (
    SELECT mmsi, ts, latitude, longitude,
           lead({'ts': ts, 'latitude': latitude, 'longitude': longitude}) OVER (PARTITION BY mmsi ORDER BY ts) AS b
    FROM @stored
), minutes AS (
    SELECT *, make_timestamptz((epoch_us(ts) // 60000000 + unnest(range(-1, 12))) * 60000000) AS minute_ts FROM legs
), between_fixes AS (
    SELECT *, @micros(ts, minute_ts) / @micros(ts, b.ts) AS part, b.longitude - longitude AS eastward,
           longitude + @short_way(eastward) * part AS unwrapped
    FROM minutes WHERE minute_ts > ts AND minute_ts < b.ts AND b.ts <= ts + INTERVAL 10 MINUTE
)
SELECT mmsi, minute_ts, latitude, longitude, false AS interpolated FROM minutes WHERE minute_ts = ts
UNION ALL
SELECT mmsi, minute_ts, latitude + (b.latitude - latitude) * part, @short_way(unwrapped), true FROM between_fixes
