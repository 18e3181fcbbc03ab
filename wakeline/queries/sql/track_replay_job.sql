SELECT file_path, line_no, mmsi, ts, latitude, longitude, session_start, speed_kmh, bearing_deg,
       is_gap_end, is_gap_start, is_pause, is_speed_change, is_turn
FROM @annotation(@file_fixes, 135) WHERE NOT is_noisy
