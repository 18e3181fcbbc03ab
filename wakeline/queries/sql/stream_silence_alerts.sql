SELECT seq AS last_seq, mmsi, ts AS last_ts, latitude, longitude, session_end AS silent_at
FROM @live_annotated(@usable_fixes, 135, 135)
QUALIFY is_last AND max(ts) OVER () > session_end
