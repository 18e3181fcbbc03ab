WITH tracks AS @annotated(2)
SELECT * FROM @fleet_matches(tracks)
