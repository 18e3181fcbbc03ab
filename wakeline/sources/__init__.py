"""Data sources: tables, line-delimited files, append-only logs and message topics."""
