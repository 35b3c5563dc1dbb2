SELECT person_id, term_code, seq_no, eff_date, count(*) OVER history AS versions
FROM withdrawals
WINDOW history AS (PARTITION BY person_id, term_code)
QUALIFY seq_no = max(seq_no) OVER history
