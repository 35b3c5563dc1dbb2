SELECT request_id, person_id, level_code, term_code, comment_text, user_id,
       TIMESTAMP '2024-01-15 13:04:05' AS activity_ts
FROM (SELECT DISTINCT * FROM checked_requests WHERE action = 'Insert' AND fault IS NULL)
ANTI JOIN comments USING (person_id, level_code, term_code, comment_text)
QUALIFY comment_text IS NULL
     OR row_number() OVER (PARTITION BY person_id, level_code, term_code, comment_text
                           ORDER BY requested_ts, request_id) = 1
