SELECT person_id, count(n.person_id) FILTER (change_ind IS NULL) AS current_rows,
       count(change_ind) AS former_rows,
       CASE WHEN count(n.person_id) = 0 THEN 'unknown_person'
            WHEN current_rows = 0 THEN 'no_current'
            WHEN count(DISTINCT (external_id, last_name, first_name))
                     FILTER (change_ind IS NULL) = 1 THEN 'repeated'
            ELSE 'conflicting' END AS problem
FROM (SELECT DISTINCT person_id FROM states) LEFT JOIN names n USING (person_id)
GROUP BY person_id
HAVING current_rows <> 1
