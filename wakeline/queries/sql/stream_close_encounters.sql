SELECT mmsi_a, mmsi_b, make_timestamptz(floor(epoch_us(ts) / 600000000)::BIGINT * 600000000) AS window_start,
       count(*) AS contacts, min(distance_m) AS min_distance_m
FROM @contacts(@live_stored)
GROUP BY ALL
