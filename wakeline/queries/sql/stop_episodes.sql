SELECT run.seq AS start_seq, arg_max(seq, ts) AS end_seq, mmsi, run.ts AS stop_start, max(ts) AS stop_end,
       run.latitude AS latitude, run.longitude AS longitude, count(*) AS fixes, max(@apart(run, pause)) AS drift_m
FROM @pause_runs(@stored) pause
GROUP BY mmsi, run
HAVING max(ts) >= run.ts + INTERVAL 10 MINUTE
