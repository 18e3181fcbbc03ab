SELECT mmsi_a, mmsi_b, @utc_date(ts) AS contact_day, count(*) AS contacts, min(ts) AS first_ts,
       max(ts) AS last_ts, min(distance_m) AS min_distance_m
FROM @contacts(@stored)
GROUP BY ALL
