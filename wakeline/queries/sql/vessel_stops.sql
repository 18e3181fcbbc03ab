WITH tracks AS @annotated(2)
SELECT seq AS pause_seq, mmsi, earlier.ts AS start_ts, ts AS pause_ts, later.ts AS end_ts, latitude, longitude
FROM @clean_neighbours(tracks)
WHERE earlier.is_gap_end AND is_pause AND later.is_gap_start AND later.ts < earlier.ts + INTERVAL 20 SECOND
