SELECT * FROM @usable_fixes WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
