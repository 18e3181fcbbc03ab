WITH taken AS (
    SELECT *, distance_m > 5000 AND speed_kmh > 55.56e0 AS is_jump FROM @annotated(135)
    WHERE NOT is_gap_end AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND abs(prev.latitude) <= 90 AND abs(prev.longitude) <= 180
)
SELECT mmsi, count(*) AS legs, count(*) FILTER (is_jump) AS jumps, jumps / legs AS jump_share,
       count(DISTINCT @utc_date(ts)) FILTER (is_jump) AS jump_days, max(distance_m) FILTER (is_jump) AS longest_jump_m
FROM taken GROUP BY mmsi HAVING jumps >= 3
