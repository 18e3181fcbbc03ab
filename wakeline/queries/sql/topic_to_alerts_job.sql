WITH tracks AS @topic_annotated(2)
SELECT mmsi, pause_ts, start_mmsi, start_ts, 'longtermevent' AS topic, NULL::BLOB AS record_key,
       encode('LongTermStop Event') AS record_value
FROM @fleet_matches(tracks)
