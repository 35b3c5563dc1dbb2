SELECT person_id, term_code, payload FROM in_scope
