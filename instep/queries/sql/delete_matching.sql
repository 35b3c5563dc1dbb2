SELECT * EXCLUDE (payload) FROM comments
ANTI JOIN (SELECT * FROM requests WHERE action = 'Delete')
     USING (person_id, level_code, term_code, comment_text)
