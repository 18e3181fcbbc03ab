WITH latest AS (
    SELECT s.pause_seq, s.mmsi, f.mmsi AS other_mmsi, f.ts AS other_ts, @apart(s, f) AS distance_m
    FROM @vessel_stops s JOIN @stored f ON f.ts BETWEEN s.pause_ts - INTERVAL 135 MINUTE AND s.pause_ts
    WHERE f.mmsi <> s.mmsi AND abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
    QUALIFY f.ts = max(f.ts) OVER (PARTITION BY s.pause_seq, f.mmsi)
)
SELECT pause_seq, (row_number() OVER (PARTITION BY pause_seq ORDER BY distance_m, other_mmsi))::INT AS nearness,
       mmsi, other_mmsi, other_ts, distance_m
FROM latest WHERE distance_m <= 20000
QUALIFY nearness <= 3
