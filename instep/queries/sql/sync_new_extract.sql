WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY requested_ts, request_id) AS turn
    FROM (SELECT DISTINCT * FROM checked_requests WHERE fault IS NULL)
), last_deletes AS (
    SELECT person_id, level_code, term_code, comment_text, max(turn) AS last_delete
    FROM queue WHERE action = 'Delete' GROUP BY ALL
), survivors AS (
    SELECT *
    FROM synced ANTI JOIN last_deletes USING (person_id, level_code, term_code, comment_text)
), edited AS (
    SELECT * FROM survivors
    UNION ALL
    SELECT person_id, level_code, term_code, comment_text, user_id, requested_ts,
           nullif(trim(replace(comment_text, 'Withdrawal Date ', ''), ' '), '')
    FROM queue
    LEFT JOIN last_deletes USING (person_id, level_code, term_code, comment_text)
    ANTI JOIN survivors USING (person_id, level_code, term_code, comment_text)
    WHERE action = 'Insert' AND turn > coalesce(last_delete, 0)
    QUALIFY comment_text IS NULL
         OR turn = min(turn) OVER (PARTITION BY person_id, level_code, term_code, comment_text)
), removed_again AS (
    SELECT * FROM edited
    SEMI JOIN (SELECT person_id, term_code, payload FROM edited WHERE term_code >= '201240'
               EXCEPT SELECT * FROM expected) USING (person_id, term_code)
    SEMI JOIN people USING (person_id)
    WHERE comment_text IS NOT NULL
), kept_again AS (
    SELECT * FROM edited EXCEPT ALL SELECT * FROM removed_again
)
SELECT * EXCLUDE (payload) FROM kept_again
UNION ALL
SELECT DISTINCT person_id, level_code, term_code, concat('Withdrawal Date ', payload), 'ETL_USER',
       TIMESTAMP '2024-01-16 13:04:05'
FROM (SELECT * FROM expected EXCEPT SELECT person_id, term_code, payload FROM kept_again)
JOIN in_force USING (person_id, term_code)
SEMI JOIN people USING (person_id)
WHERE level_code IS NOT NULL
