SELECT seq, mmsi, ts, session_no, session_start, session_end FROM @annotated(135)
