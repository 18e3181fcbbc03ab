SELECT *, @utc_date(ts) AS fix_day, floor(latitude * 32)::INT AS cell_y, floor(longitude * 32)::INT AS cell_x
FROM $1
WHERE NOT is_noisy AND isfinite(speed_kmh) AND abs(latitude) <= 90 AND abs(longitude) <= 180
