WITH removed_again AS (
    SELECT c.* FROM synced c
    SEMI JOIN (SELECT person_id, term_code, payload FROM synced WHERE term_code >= '201240'
               EXCEPT SELECT * FROM expected) USING (person_id, term_code)
    SEMI JOIN people USING (person_id)
    WHERE comment_text IS NOT NULL
), missing_again AS (
    SELECT * FROM expected
    EXCEPT
    SELECT person_id, term_code, payload
    FROM (SELECT * FROM synced EXCEPT ALL SELECT * FROM removed_again)
)
SELECT 'Delete' AS action, person_id, level_code, term_code, comment_text FROM removed_again
UNION
SELECT 'Insert', person_id, level_code, term_code, concat('Withdrawal Date ', payload)
FROM missing_again JOIN in_force USING (person_id, term_code) SEMI JOIN people USING (person_id)
WHERE level_code IS NOT NULL
