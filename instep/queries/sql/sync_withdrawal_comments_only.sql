WITH marked AS (
    SELECT *, is_stale AND coalesce(starts_with(comment_text, 'Withdrawal Date '), false) AS goes
    FROM rated
), all_changes AS (
    SELECT 'Delete' AS action, person_id, level_code, term_code, comment_text FROM marked WHERE goes
    UNION
    SELECT 'Insert', person_id, level_code, term_code, concat('Withdrawal Date ', payload)
    FROM (SELECT * FROM expected
          EXCEPT SELECT person_id, term_code, payload FROM marked WHERE NOT goes)
    JOIN in_force USING (person_id, term_code)
    WHERE level_code IS NOT NULL
)
SELECT * FROM all_changes SEMI JOIN people USING (person_id)
