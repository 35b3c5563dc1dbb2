WITH facts AS (
    SELECT term_code, 'withdrawal' AS fact FROM withdrawals
    UNION ALL SELECT term_code, 'comment' FROM comments
    UNION ALL SELECT term_code, 'removed row' FROM all_removed
    UNION ALL SELECT term_code, 'delete'
              FROM (SELECT DISTINCT person_id, level_code, term_code, comment_text FROM all_removed)
    UNION ALL SELECT term_code, 'insert'
              FROM (SELECT DISTINCT * FROM all_needed WHERE level_code IS NOT NULL)
)
SELECT term_code, count(*) FILTER (fact = 'delete') AS deleted,
       count(*) FILTER (fact = 'insert') AS inserted,
       count(*) FILTER (fact IN ('comment', 'insert')) - count(*) FILTER (fact = 'removed row')
           AS rows_after
FROM facts WHERE term_code > '' AND term_code < '201240'
GROUP BY term_code
