SELECT * EXCLUDE (payload) FROM added
