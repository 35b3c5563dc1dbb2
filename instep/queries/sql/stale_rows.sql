SELECT * FROM stale
