WITH known AS (
    SELECT DISTINCT ON (person_id, term_code) person_id, term_code, seq_no, eff_date
    FROM withdrawals JOIN term_codes USING (term_code)
    WHERE activity_ts < end_date + 1
    ORDER BY seq_no DESC
)
SELECT person_id, term_code, k.seq_no AS seq_no_then, k.eff_date AS date_then,
       l.seq_no AS seq_no_now, l.eff_date AS date_now,
       CASE WHEN k.seq_no IS NULL THEN 'unrecorded'
            WHEN k.eff_date IS NOT DISTINCT FROM l.eff_date THEN 'same'
            ELSE 'changed' END AS status
FROM latest l JOIN term_codes USING (term_code) LEFT JOIN known k USING (person_id, term_code)
WHERE end_date IS NOT NULL
