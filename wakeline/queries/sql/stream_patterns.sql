WITH tracks AS @live_annotated(@usable_fixes, 2, 2), clean AS @clean_neighbours(tracks)
SELECT 'signal_resumption' AS pattern, seq AS first_seq, mmsi, ts AS first_ts, seq AS last_seq, ts AS last_ts
FROM clean WHERE is_gap_end
UNION ALL
SELECT 'pause_onset', earlier.seq, mmsi, earlier.ts, seq, ts FROM clean WHERE is_pause AND NOT earlier.is_pause
UNION ALL
SELECT 'vessel_stop', earlier.seq, mmsi, earlier.ts, later.seq, later.ts FROM clean
WHERE earlier.is_gap_end AND is_pause AND later.is_gap_start AND later.ts < earlier.ts + INTERVAL 20 SECOND
