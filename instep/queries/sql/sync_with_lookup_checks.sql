SELECT DISTINCT person_id, level_code, term_code, comment_text,
       CASE WHEN level_code IS NULL THEN 'null_level'
            WHEN term_code NOT IN (SELECT term_code FROM term_codes) THEN 'unknown_term'
            WHEN level_code NOT IN (SELECT level_code FROM level_codes) THEN 'unknown_level'
            ELSE 'inserted' END AS outcome
FROM needed
