SELECT mmsi, session_start, session_end, count(*) AS fixes
FROM @live_annotated(@feed_fixes, 135, 135)
GROUP BY ALL
