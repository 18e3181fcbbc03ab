SELECT * FROM @with_newest_time($1) WHERE newest_ts IS NULL OR ts + INTERVAL $2 MINUTE > newest_ts
