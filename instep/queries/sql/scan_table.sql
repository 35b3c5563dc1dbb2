WITH cells AS (
    SELECT 'withdrawals' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM withdrawals)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        person_id, term_code, seq_no, eff_date))
    UNION ALL
    SELECT 'transcript_comments' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transcript_comments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        person_id, level_code, term_code, comment_text, user_id, activity_ts))
    UNION ALL
    SELECT 'identities' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM identities)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        person_id, external_id, last_name, first_name, change_ind))
    UNION ALL
    SELECT 'study_levels' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM study_levels)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        person_id, term_code_eff, level_code))
    UNION ALL
    SELECT 'run_params' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM run_params)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        job, run_no, param_no, param_value))
    UNION ALL
    SELECT 'param_defs' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM param_defs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        job, param_no, description))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (nullif(value, '') IS NULL) AS null_count,
       (max(length(nullif(value, '')))
           FILTER (column_name NOT IN ('person_id', 'seq_no', 'eff_date', 'activity_ts', 'run_no'))
       )::INT AS max_length
FROM cells GROUP BY ALL
