SELECT person_id, external_id, display_name, level_code, term_code, comment_text,
       count(*) AS attempts
FROM stale JOIN in_scope USING (person_id, term_code) JOIN people USING (person_id)
GROUP BY ALL
