WITH days AS (
    SELECT *, unnest(list_distinct([@utc_date(prev.ts), fix_day])) AS activity_day FROM @stored WHERE NOT is_gap_end
), shares AS (
    SELECT *, least(epoch_us(ts), epoch_us(activity_day + 1))
              - greatest(epoch_us(prev.ts), epoch_us(activity_day)) AS covered_us
    FROM days
)
SELECT mmsi, activity_day, coalesce(sum(covered_us) FILTER (speed_kmh < 1.852e0), 0) / 1e6 AS paused_s,
       coalesce(sum(covered_us) FILTER (speed_kmh >= 1.852e0), 0) / 1e6 AS moving_s,
       sum(shares.distance_m * covered_us / @micros(prev.ts, ts)) AS distance_m, max(speed_kmh) AS max_speed_kmh
FROM shares WHERE covered_us > 0 GROUP BY mmsi, activity_day
