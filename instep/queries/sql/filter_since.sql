SELECT person_id, term_code, seq_no, eff_date FROM withdrawals WHERE term_code >= '201240'
