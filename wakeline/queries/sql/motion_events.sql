WITH flags AS (
    SELECT *, unnest(['gap_end', 'gap_start', 'pause', 'speed_change', 'turn']) AS event,
           unnest([is_gap_end, is_gap_start, is_pause, is_speed_change, is_turn]) AS occurs
    FROM @annotated(135) WHERE NOT is_noisy
)
SELECT seq, event, mmsi, ts, latitude, longitude, row_number() OVER kind AS event_no,
       (epoch_us(ts) - epoch_us(lag(ts) OVER kind)) // 1000000 AS since_last_s
FROM flags WHERE occurs
WINDOW kind AS (PARTITION BY mmsi, event ORDER BY ts, seq)
