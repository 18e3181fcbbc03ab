SELECT seq, prev.seq AS prev_seq, mmsi, ts, interval_s, distance_m, speed_kmh, bearing_deg,
       speed_delta_kmh, bearing_delta_deg
FROM @annotated(135) WHERE NOT is_gap_end
