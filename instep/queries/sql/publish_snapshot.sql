SELECT term_code, count(*) FILTER (is_before) AS rows_before,
       count(*) FILTER (NOT is_before) AS rows_after,
       coalesce(term_code IN (SELECT term_code FROM changes), false) AS rewritten
FROM (SELECT term_code, true AS is_before FROM comments
      UNION ALL SELECT term_code, false FROM synced)
GROUP BY term_code
