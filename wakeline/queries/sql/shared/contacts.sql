WITH under_way AS (SELECT mmsi, ts, latitude, longitude FROM $1 WHERE speed_kmh >= 1.852e0)
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, least(a.ts, b.ts) AS ts, @apart(a, b) AS distance_m
FROM under_way a JOIN under_way b ON b.ts BETWEEN a.ts - INTERVAL 30 SECOND AND a.ts + INTERVAL 30 SECOND
WHERE CASE WHEN a.mmsi < b.mmsi THEN distance_m <= 500 END
