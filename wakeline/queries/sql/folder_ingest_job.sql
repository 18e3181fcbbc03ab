SELECT file_path, feed, count(*) AS line_count, count(*) - count(reason) AS fixes, count(reason) AS rejected
FROM @parsed(@text_scan)
GROUP BY ALL
