"""Console, text file and table sinks. Writes to storage are idempotent, so retries never create duplicates."""
