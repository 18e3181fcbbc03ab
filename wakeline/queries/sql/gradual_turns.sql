WITH changes AS (
    SELECT mmsi, session_start, ts, lag(seq) OVER session AS from_seq, lag(ts) OVER session AS from_ts,
           bearing_deg - lag(bearing_deg) OVER session AS change,
           speed_kmh >= 1.852e0 AND lag(speed_kmh) OVER session >= 1.852e0 AS both_move
    FROM @stored
    WINDOW session AS (PARTITION BY mmsi, session_start ORDER BY ts)
), steps AS (
    SELECT *, @short_way(change) AS turned,
           CASE WHEN both_move AND abs(turned) > 1 AND abs(turned) <= 15 THEN sign(turned) ELSE 0 END AS side
    FROM changes
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts)
              - row_number() OVER (PARTITION BY mmsi, side ORDER BY ts) AS run_no
    FROM steps
)
SELECT arg_min(from_seq, ts) AS start_seq, mmsi, min(from_ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS step_count, sum(turned) AS turn_deg
FROM runs WHERE side <> 0
GROUP BY mmsi, side, run_no
HAVING abs(sum(turned)) > 45
