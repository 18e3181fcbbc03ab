SELECT *, lag({'seq': seq, 'ts': ts, 'is_gap_end': is_gap_end, 'is_pause': is_pause}) OVER track AS earlier,
       lead({'seq': seq, 'ts': ts, 'is_gap_start': is_gap_start}) OVER track AS later
FROM $1 WHERE NOT is_noisy
WINDOW track AS (PARTITION BY mmsi ORDER BY ts, seq)
