SELECT DISTINCT request_id, action, person_id, level_code, term_code, comment_text,
       coalesce(fault, 'accepted') AS status
FROM checked_requests
