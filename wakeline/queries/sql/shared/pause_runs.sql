WITH counted AS (
    SELECT *, count(*) FILTER (NOT is_pause) OVER (PARTITION BY mmsi, session_start ORDER BY ts) AS run_no FROM $1
)
SELECT *, first({'seq': seq, 'ts': ts, 'latitude': latitude, 'longitude': longitude})
          OVER (PARTITION BY mmsi, session_start, run_no ORDER BY ts) AS run
FROM counted WHERE is_pause
