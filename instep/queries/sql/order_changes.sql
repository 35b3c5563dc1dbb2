SELECT * FROM ordered_changes
