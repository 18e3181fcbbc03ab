SELECT run.seq AS start_seq, mmsi, run.ts AS stop_start, run.latitude AS latitude, run.longitude AS longitude,
       min(ts) AS alert_ts
FROM @pause_runs(@live_stored)
WHERE ts >= run.ts + INTERVAL 10 MINUTE
GROUP BY mmsi, run
