SELECT person_id, term_code, seq_no, eff_date, term_code_eff, level_code
FROM withdrawals JOIN in_force USING (person_id, term_code)
