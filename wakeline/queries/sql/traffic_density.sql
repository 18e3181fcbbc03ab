SELECT cell_y, cell_x, count(*) AS fixes, count(DISTINCT mmsi) AS vessels,
       count(DISTINCT (mmsi, floor(epoch_us(ts) / 3600000000))) AS vessel_hours,
       count(*) FILTER (is_pause) AS pauses, count(*) FILTER (is_turn) AS turns,
       avg(speed_kmh) FILTER (speed_kmh >= 1.852e0) AS moving_speed_kmh
FROM @stored GROUP BY ALL
