WITH legs AS (
    SELECT *, NOT is_gap_end AND NOT is_noisy AND isfinite(speed_kmh) AS is_good FROM @annotated(135)
)
SELECT mmsi, session_start, session_end, count(*) AS fixes, count(*) FILTER (is_noisy) AS noisy_fixes,
       count(*) FILTER (is_pause AND NOT is_noisy) AS pauses,
       count(*) FILTER (is_speed_change AND NOT is_noisy) AS speed_changes,
       count(*) FILTER (is_turn AND NOT is_noisy) AS turns,
       coalesce(sum(legs.distance_m) FILTER (is_good), 0) AS distance_m,
       3.6e0 * sum(legs.distance_m) FILTER (is_good) / sum(interval_s) FILTER (is_good) AS mean_speed_kmh,
       max(speed_kmh) FILTER (is_good) AS max_speed_kmh
FROM legs GROUP BY mmsi, session_start, session_end
