WITH linked AS (
    SELECT *, lag({'seq': seq, 'ts': ts, 'latitude': latitude, 'longitude': longitude}) OVER track AS prev,
           coalesce(ts > lag(ts) OVER track + INTERVAL $2 MINUTE, true) AS is_gap_end,
           coalesce(lead(ts) OVER track > ts + INTERVAL $2 MINUTE, true) AS is_last
    FROM $1
    WINDOW track AS (PARTITION BY mmsi ORDER BY ts, seq)
), measured AS (
    SELECT *, (sum(is_gap_end::INT) OVER (PARTITION BY mmsi ORDER BY ts, seq))::BIGINT AS session_no,
           @micros(prev.ts, ts) // 1000000 AS interval_s,
           @metres(prev.latitude, prev.longitude, latitude, longitude) AS distance_m,
           degrees(atan2(
               sin(radians(longitude) - radians(prev.longitude)) * cos(radians(latitude)),
               cos(radians(prev.latitude)) * sin(radians(latitude))
               - sin(radians(prev.latitude)) * cos(radians(latitude))
                 * cos(radians(longitude) - radians(prev.longitude)))) AS angle
    FROM linked
), moving AS (
    SELECT *, min(ts) OVER session AS session_start, max(ts) OVER session + INTERVAL $2 MINUTE AS session_end,
           CASE WHEN is_gap_end THEN 0 WHEN interval_s > 0 THEN distance_m / interval_s * 3.6e0
                WHEN distance_m > 0 THEN 'Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS speed_kmh,
           CASE WHEN is_gap_end THEN 0 WHEN angle < 0 THEN angle + 360 ELSE abs(angle) END AS bearing_deg
    FROM measured
    WINDOW session AS (PARTITION BY mmsi, session_no)
), changing AS (
    SELECT *, speed_kmh - lag(speed_kmh) OVER session AS speed_delta_kmh,
           bearing_deg - lag(bearing_deg) OVER session AS bearing_delta_deg
    FROM moving
    WINDOW session AS (PARTITION BY mmsi, session_no ORDER BY ts, seq)
)
SELECT *, is_last AND NOT is_gap_end AS is_gap_start,
       NOT is_gap_end AND speed_kmh < 1.852e0 AS is_pause,
       NOT is_gap_end AND NOT isnan(speed_delta_kmh) AND abs(speed_delta_kmh) > 0.463e0 AS is_speed_change,
       NOT is_gap_end AND abs(bearing_delta_deg) > 15 AS is_turn,
       NOT is_gap_end AND (NOT isnan(speed_kmh) AND speed_kmh > 55.56e0 OR abs(bearing_delta_deg) > 60) AS is_noisy
FROM changing
