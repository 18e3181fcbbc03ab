WITH stops AS @stop_episodes
SELECT a.start_seq AS stop_a, b.start_seq AS stop_b, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b,
       greatest(a.stop_start, b.stop_start) AS overlap_start, least(a.stop_end, b.stop_end) AS overlap_end,
       @apart(a, b) AS distance_m
FROM stops a JOIN stops b ON a.stop_start < b.stop_end AND b.stop_start < a.stop_end
WHERE a.mmsi < b.mmsi AND overlap_end >= overlap_start + INTERVAL 10 MINUTE AND distance_m <= 200
