WITH silences AS (
    SELECT mmsi, ts, seq, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY mmsi ORDER BY ts, seq)) AS silence_us
    FROM @usable_fixes
), candidates AS (
    SELECT *, unnest([1, 2, 5, 15, 60, 135, 360]) AS gap_minutes FROM silences
), numbered AS (
    SELECT *, count(*) FILTER (silence_us > gap_minutes::BIGINT * 60000000)
              OVER (PARTITION BY gap_minutes, mmsi ORDER BY ts, seq) AS session_no
    FROM candidates
), found AS (
    SELECT gap_minutes, count(*) AS fixes, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS duration_s
    FROM numbered GROUP BY gap_minutes, mmsi, session_no
)
SELECT gap_minutes, count(*) AS sessions, count(*) FILTER (fixes = 1) AS single_fix_sessions,
       max(fixes) AS max_fixes, list(duration_s ORDER BY duration_s)[(count(*) + 1) // 2] AS median_duration_s
FROM found GROUP BY gap_minutes
