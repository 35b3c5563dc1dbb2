SELECT external_id, person_id, bool_or(change_ind IS NULL) AS is_current,
       (SELECT min(external_id) FROM people p WHERE p.person_id = n.person_id)
           AS current_external_id,
       count(*) OVER (PARTITION BY external_id) AS holders
FROM names n
WHERE person_id IS NOT NULL AND external_id IS NOT NULL
GROUP BY external_id, person_id
