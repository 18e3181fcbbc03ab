WITH live AS @live_annotated(@usable_fixes, 2, 135)
SELECT * FROM @stored_of(live)
