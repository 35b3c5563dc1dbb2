SELECT person_id, external_id, change_ind, display_name FROM names
