SELECT person_id, term_code, level_code, array_to_string(codes, ',') AS expected_levels,
       count(*) AS comment_rows
FROM rated
JOIN (SELECT person_id, term_code, list(DISTINCT level_code ORDER BY level_code) AS codes
      FROM in_force WHERE level_code IS NOT NULL GROUP BY ALL) USING (person_id, term_code)
WHERE NOT is_stale AND NOT list_contains(codes, level_code)
GROUP BY ALL
