WITH fixes AS (
    SELECT *, latitude = prev.latitude AND longitude = prev.longitude AS unmoved FROM @annotated(135)
)
SELECT seq, mmsi, ts, speed_kmh,
       CASE WHEN isinf(speed_kmh) THEN 'zero_interval'
            WHEN NOT isnan(speed_kmh) AND speed_kmh > 55.56e0 THEN 'too_fast'
            WHEN lag(is_gap_end) OVER track THEN 'first_leg'
            WHEN unmoved OR lag(unmoved) OVER track THEN 'standstill'
            WHEN abs(bearing_delta_deg) >= 300 THEN 'across_north'
            ELSE 'sharp_turn' END AS cause,
       lag(is_noisy) OVER track AS after_noise
FROM fixes
WINDOW track AS (PARTITION BY mmsi ORDER BY ts, seq)
QUALIFY is_noisy
