SELECT * EXCLUDE (payload) FROM synced
