SELECT DISTINCT person_id, level_code, term_code_eff AS valid_from,
       (SELECT min(term_code_eff) FROM levels n
        WHERE n.person_id = l.person_id AND n.term_code_eff > l.term_code_eff) AS valid_before
FROM levels l
WHERE person_id IS NOT NULL AND term_code_eff IS NOT NULL
