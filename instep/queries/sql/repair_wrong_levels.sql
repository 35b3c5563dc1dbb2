WITH wanted AS (
    SELECT DISTINCT person_id, term_code, level_code FROM in_force WHERE level_code IS NOT NULL
), correct AS (
    SELECT * EXCLUDE (due, has_withdrawal, is_stale) FROM rated WHERE NOT is_stale
), misplaced AS (
    SELECT * FROM correct
    SEMI JOIN wanted USING (person_id, term_code)
    ANTI JOIN wanted held USING (person_id, term_code, level_code)
)
SELECT * EXCLUDE (payload) FROM (SELECT * FROM comments EXCEPT ALL SELECT * FROM misplaced)
UNION ALL
SELECT person_id, level_code, term_code, concat('Withdrawal Date ', payload), 'ETL_USER',
       TIMESTAMP '2024-01-15 13:04:05'
FROM (SELECT DISTINCT person_id, term_code, payload FROM misplaced)
JOIN wanted USING (person_id, term_code)
ANTI JOIN correct USING (person_id, term_code, level_code)
