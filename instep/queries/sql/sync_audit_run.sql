SELECT * EXCLUDE (position) FROM ordered_changes
