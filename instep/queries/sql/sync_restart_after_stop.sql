SELECT 'stopped' AS stage, term_code, count(*) AS row_count, 0::BIGINT AS inserted_rows
FROM comments GROUP BY ALL
UNION ALL
SELECT stage, term_code, count(*), (SELECT count(*) FROM added a WHERE a.term_code = s.term_code)
FROM synced s, (VALUES ('restarted'), ('repeated')) stages(stage)
GROUP BY stage, term_code
