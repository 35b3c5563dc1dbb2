SELECT person_id, level_code, term_code, comment_text,
       count(*) FILTER (is_before) AS copies_before, count(*) FILTER (NOT is_before) AS copies_after
FROM (SELECT *, true AS is_before FROM comments UNION ALL SELECT *, false FROM synced)
GROUP BY ALL
HAVING copies_before <> copies_after
