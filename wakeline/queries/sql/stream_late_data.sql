SELECT seq, feed, mmsi, ts, newest_ts, @micros(ts, newest_ts) // 1000 AS behind_ms,
       ts + INTERVAL 135 MINUTE <= newest_ts AS late_for_cleaning
FROM @with_newest_time(@usable_fixes)
WHERE ts + INTERVAL 2 MINUTE <= newest_ts
