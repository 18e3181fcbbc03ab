WITH clean AS (
    SELECT mmsi, seq, ts, is_turn, is_speed_change, is_pause, row_number() OVER track AS place,
           count(*) FILTER (is_turn) OVER track AS turn_no
    FROM @annotated(135) WHERE NOT is_noisy
    WINDOW track AS (PARTITION BY mmsi ORDER BY ts, seq)
)
SELECT f.seq AS first_seq, p.seq AS pause_seq, p.mmsi, f.ts AS first_ts, b.seq AS change_seq, p.ts AS pause_ts,
       l.turn_no - f.turn_no + 1 AS turns
FROM clean p
JOIN clean b ON b.mmsi = p.mmsi AND b.place = p.place - 1
JOIN clean l ON l.mmsi = p.mmsi AND l.place = p.place - 2
JOIN clean f ON f.mmsi = p.mmsi AND f.place <= l.place AND p.ts < f.ts + INTERVAL 10 MINUTE
WHERE p.is_pause AND b.is_speed_change AND l.is_turn AND f.is_turn
