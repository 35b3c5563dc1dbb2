SELECT person_id, external_id, last_name, first_name FROM people
