SELECT * FROM changes
SEMI JOIN (
    SELECT * FROM (SELECT person_id, term_code, activity_ts FROM withdrawals
                   UNION ALL SELECT person_id, term_code, activity_ts FROM comments)
    WHERE activity_ts IS NULL OR activity_ts > TIMESTAMP '2023-01-01'
) USING (person_id, term_code)
