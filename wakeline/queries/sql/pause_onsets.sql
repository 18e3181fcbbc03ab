WITH tracks AS @annotated(2)
SELECT seq AS pause_seq, mmsi, earlier.seq AS before_seq, earlier.ts AS before_ts, ts AS pause_ts,
       latitude, longitude
FROM @clean_neighbours(tracks)
WHERE is_pause AND NOT earlier.is_pause
