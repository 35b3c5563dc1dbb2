WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY requested_ts, request_id) AS turn
    FROM (SELECT DISTINCT * FROM checked_requests WHERE fault IS NULL)
), last_deletes AS (
    SELECT person_id, level_code, term_code, comment_text, max(turn) AS last_delete
    FROM queue WHERE action = 'Delete' GROUP BY ALL
), survivors AS (
    SELECT * EXCLUDE (payload)
    FROM comments ANTI JOIN last_deletes USING (person_id, level_code, term_code, comment_text)
)
SELECT * FROM survivors
UNION ALL
SELECT person_id, level_code, term_code, comment_text, user_id, requested_ts
FROM queue
LEFT JOIN last_deletes USING (person_id, level_code, term_code, comment_text)
ANTI JOIN survivors USING (person_id, level_code, term_code, comment_text)
WHERE action = 'Insert' AND turn > coalesce(last_delete, 0)
QUALIFY comment_text IS NULL
     OR turn = min(turn) OVER (PARTITION BY person_id, level_code, term_code, comment_text)
