WITH clean_sessions AS (
    SELECT mmsi, session_end, list({'seq': seq, 'ts': ts, 'is_pause': is_pause} ORDER BY ts, seq) AS fixes
    FROM $1 WHERE NOT is_noisy GROUP BY ALL
), fleet AS (
    SELECT mmsi, session_end, fixes[1] AS first_fix, fixes[2] AS second_fix, row_number() OVER by_end AS place,
           CASE WHEN len(fixes) > 2 THEN session_end ELSE lead(session_end) OVER by_end END
           - INTERVAL 20 SECOND AS horizon
    FROM clean_sessions
    WINDOW by_end AS (ORDER BY session_end, mmsi)
)
SELECT s.second_fix.seq AS pause_seq, a.first_fix.seq AS start_seq, s.mmsi, s.second_fix.ts AS pause_ts,
       a.mmsi AS start_mmsi, a.first_fix.ts AS start_ts
FROM fleet s JOIN fleet a ON a.place <= s.place AND a.session_end > s.horizon
WHERE s.second_fix.is_pause
