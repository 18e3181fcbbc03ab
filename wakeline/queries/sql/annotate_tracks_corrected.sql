WITH corrected AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi, session_no ORDER BY ts, seq) > 2 AS has_change,
           least(abs(bearing_delta_deg), 360 - abs(bearing_delta_deg)) AS turned
    FROM @annotated(135)
)
SELECT seq, mmsi, ts, latitude, longitude, session_start, speed_kmh, bearing_deg, is_gap_end, is_gap_start,
       is_pause, has_change AND is_speed_change AS is_speed_change, has_change AND turned > 15 AS is_turn,
       NOT isnan(speed_kmh) AND speed_kmh > 55.56e0 OR has_change AND turned > 60 AS is_noisy
FROM corrected
