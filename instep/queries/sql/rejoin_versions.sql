SELECT person_id, term_code, seq_no, eff_date, m.payload AS due,
       seq_no = max(seq_no) OVER (PARTITION BY person_id, term_code) AS is_latest,
       EXISTS (SELECT 1 FROM in_scope c
               WHERE c.person_id = v.person_id AND c.term_code = v.term_code
                 AND c.payload IS NOT DISTINCT FROM v.written) AS on_transcript
FROM versions v JOIN missing m USING (person_id, term_code)
