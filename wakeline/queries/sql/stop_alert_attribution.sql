SELECT pause_seq, mmsi, pause_ts, count(*) AS alerts, count(*) FILTER (start_mmsi <> mmsi) AS foreign_alerts,
       min(start_ts) AS first_start_ts, pause_seq IN (SELECT pause_seq FROM @vessel_stops) AS confirmed
FROM @long_term_stops
GROUP BY pause_seq, mmsi, pause_ts
