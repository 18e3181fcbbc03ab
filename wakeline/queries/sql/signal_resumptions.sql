SELECT seq, mmsi, ts, prev.seq AS last_seq, prev.ts AS last_ts, interval_s AS silence_s,
       CASE WHEN prev IS NOT NULL THEN distance_m END AS moved_m,
       coalesce(ts > prev.ts + INTERVAL 135 MINUTE, false) AS is_long_silence
FROM @annotated(2) WHERE is_gap_end
