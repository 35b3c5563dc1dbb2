SELECT person_id, term_code, payload AS due,
       CASE WHEN NOT EXISTS (SELECT 1 FROM people p WHERE p.person_id = u.person_id)
                 THEN 'no_identity'
            WHEN NOT EXISTS (SELECT 1 FROM in_force f
                             WHERE f.person_id = u.person_id AND f.term_code = u.term_code)
                 THEN 'no_level'
            ELSE 'null_level' END AS reason,
       (SELECT count(*) FROM removed r
        WHERE r.person_id = u.person_id AND r.term_code = u.term_code) AS rows_lost
FROM (SELECT * FROM expected EXCEPT SELECT person_id, term_code, payload FROM synced) u
