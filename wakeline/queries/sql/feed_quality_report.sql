WITH marked AS @repeats_marked(feed_lines), judged AS @annotation(@feed_fixes, 135)
SELECT l.feed, @utc_date(l.received_at) AS arrival_day, count(*) AS line_count,
       count(*) FILTER (l.is_repeat) AS repeats,
       count(*) FILTER (NOT l.is_repeat AND j.seq IS NULL) AS invalid,
       count(*) FILTER (j.is_noisy) AS noisy, count(*) FILTER (NOT j.is_noisy) AS kept,
       count(*) FILTER (j.in_milliseconds) AS in_milliseconds,
       count(*) FILTER (abs(j.latitude) > 90 OR abs(j.longitude) > 180) AS out_of_range
FROM marked l LEFT JOIN judged j ON j.seq = l.seq
GROUP BY 1, 2
