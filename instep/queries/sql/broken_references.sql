WITH cells AS (
    SELECT 'withdrawals' AS table_name, column_name, nullif(value, '') AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM withdrawals)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (person_id, term_code))
    UNION ALL
    SELECT 'transcript_comments' AS table_name, column_name, nullif(value, '') AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transcript_comments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (person_id, term_code, level_code))
    UNION ALL
    SELECT 'study_levels' AS table_name, column_name, nullif(value, '') AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM study_levels)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (person_id, term_code_eff, level_code))
), known AS (
    SELECT 'person_id' AS column_name, person_id::VARCHAR AS value FROM identities
    UNION SELECT 'term_code', term_code FROM term_codes
    UNION SELECT 'term_code_eff', term_code FROM term_codes
    UNION SELECT 'level_code', level_code FROM level_codes
)
SELECT table_name, column_name, count(*) FILTER (c.value IS NULL) AS null_rows,
       count(c.value) FILTER (k.value IS NULL) AS unknown_rows,
       count(DISTINCT c.value) FILTER (k.value IS NULL) AS unknown_values
FROM cells c LEFT JOIN known k USING (column_name, value)
GROUP BY ALL
