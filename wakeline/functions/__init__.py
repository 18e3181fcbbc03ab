"""Column expressions for time, geodesy and text."""
