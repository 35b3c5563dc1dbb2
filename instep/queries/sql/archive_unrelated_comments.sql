SELECT * EXCLUDE (payload) FROM in_scope SEMI JOIN people USING (person_id)
WHERE NOT contains(comment_text, 'Withdrawal Date ')
  AND trim(comment_text, ' ') <> ''
  AND NOT regexp_full_match(trim(comment_text, ' '), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
