WITH tracks AS @annotation(@file_fixes, 2)
SELECT mmsi, pause_ts, start_mmsi, start_ts, 'LongTermStop Event' AS alert FROM @fleet_matches(tracks)
