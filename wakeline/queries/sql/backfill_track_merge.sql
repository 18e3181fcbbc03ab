WITH reports AS (
    SELECT *, false AS from_backfill FROM position_fixes
    UNION ALL
    SELECT DISTINCT *, true FROM backfill_fixes WHERE seq NOT IN (SELECT seq FROM position_fixes)
), fixes AS (
    SELECT * FROM reports WHERE ts IS NOT NULL AND mmsi IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
)
SELECT seq, mmsi, ts, latitude, longitude, session_start, speed_kmh, bearing_deg,
       is_gap_end, is_gap_start, is_pause, is_speed_change, is_turn, from_backfill
FROM @annotation(fixes, 135) WHERE NOT is_noisy
