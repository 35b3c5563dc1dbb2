SELECT person_id, term_code, seq_no, level_code, external_id,
       concat('Withdrawal Date ', written) AS comment_text,
       CASE WHEN p.person_id IS NULL THEN 'no_identity'
            WHEN term_code_eff IS NULL THEN 'no_level'
            WHEN level_code IS NULL THEN 'null_level'
            ELSE 'ready' END AS status
FROM versions
LEFT JOIN (SELECT DISTINCT * FROM in_force) USING (person_id, term_code)
LEFT JOIN (SELECT person_id, min(external_id) AS external_id FROM people GROUP BY ALL) p
     USING (person_id)
WHERE term_code >= '201240'
