WITH fixes AS (SELECT *, @utc_date(ts) AS fix_day FROM @annotated(135))
SELECT ['day_feed', 'day', 'feed', 'all'][grouping(fix_day, feed) + 1] AS grain, fix_day, feed, count(*) AS fixes,
       count(DISTINCT mmsi) AS vessels, count(*) FILTER (is_gap_end) AS sessions_begun,
       count(*) FILTER (is_noisy) AS noisy_fixes, count(*) FILTER (is_pause AND NOT is_noisy) AS pauses,
       count(*) FILTER (is_speed_change AND NOT is_noisy) AS speed_changes,
       count(*) FILTER (is_turn AND NOT is_noisy) AS turns
FROM fixes GROUP BY CUBE (fix_day, feed) HAVING count(*) > 0
