WITH archive AS @annotated(135)
SELECT * FROM @stored_of(archive)
