SELECT * FROM @session_counts
