SELECT person_id, term_code, seq_no, eff_date, activity_ts FROM latest
