SELECT mmsi, session_start, session_end, count(*) AS fixes FROM @annotated(135) GROUP BY ALL
