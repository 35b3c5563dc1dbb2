WITH drifted AS (SELECT * FROM states WHERE state <> 'in_sync')
SELECT 'term' AS grain, term_code AS period, count(DISTINCT person_id) AS persons
FROM drifted GROUP BY ALL
UNION ALL SELECT 'year', left(term_code, 4), count(DISTINCT person_id) FROM drifted GROUP BY ALL
UNION ALL SELECT 'all', 'all', count(DISTINCT person_id) FROM drifted
