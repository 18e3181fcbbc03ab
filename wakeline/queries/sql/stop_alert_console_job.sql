WITH tracks AS @live_annotated(@feed_fixes, 2, 2)
SELECT *, 'LongTermStop Event' AS alert FROM @fleet_matches(tracks)
