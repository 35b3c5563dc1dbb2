SELECT person_id, level_code, term_code, comment_text
FROM (SELECT * FROM synced SEMI JOIN expected USING (person_id, term_code)
      UNION ALL
      SELECT * FROM comments ANTI JOIN expected USING (person_id, term_code))
