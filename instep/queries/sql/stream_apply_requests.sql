SELECT DISTINCT ON (person_id, level_code, term_code, comment_text)
       person_id, level_code, term_code, comment_text, request_id AS last_request_id,
       c.person_id IS NOT NULL AS was_present, action = 'Insert' AS is_present
FROM checked_requests
LEFT JOIN (SELECT DISTINCT person_id, level_code, term_code, comment_text FROM comments) c
     USING (person_id, level_code, term_code, comment_text)
WHERE fault IS NULL AND comment_text IS NOT NULL
ORDER BY requested_ts DESC, request_id DESC
