SELECT * FROM position_fixes
WHERE ts IS NOT NULL AND mmsi IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
