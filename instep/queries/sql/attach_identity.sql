SELECT person_id, term_code, seq_no, eff_date, external_id, last_name, first_name
FROM withdrawals JOIN people USING (person_id)
WHERE term_code >= '201240'
