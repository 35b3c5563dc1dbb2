-- What the other statements build on. Empty strings count as null throughout.
WITH versions AS (
    SELECT *, strftime(eff_date, '%d-%b-%Y') AS written FROM withdrawals
), comments AS (
    SELECT person_id, nullif(level_code, '') AS level_code, nullif(term_code, '') AS term_code,
           nullif(comment_text, '') AS comment_text, nullif(user_id, '') AS user_id, activity_ts,
           nullif(trim(replace(comment_text, 'Withdrawal Date ', ''), ' '), '') AS payload
    FROM transcript_comments
), names AS (
    SELECT person_id, nullif(external_id, '') AS external_id, nullif(last_name, '') AS last_name,
           nullif(first_name, '') AS first_name, nullif(change_ind, '') AS change_ind,
           array_to_string(list_transform(
               regexp_extract_all(
                   left(concat(ltrim(last_name, ' '), ', ', coalesce(nullif(first_name, ''), ' ')),
                        30),
                   '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda piece: upper(piece[1]) || lower(piece[2:])), '') AS display_name
    FROM identities
), people AS (
    SELECT * FROM names WHERE change_ind IS NULL
), levels AS (
    SELECT person_id, nullif(term_code_eff, '') AS term_code_eff,
           nullif(level_code, '') AS level_code
    FROM study_levels
), requests AS (
    SELECT request_id, nullif(action, '') AS action, person_id,
           nullif(level_code, '') AS level_code, nullif(term_code, '') AS term_code,
           nullif(comment_text, '') AS comment_text,
           coalesce(left(upper(nullif(user_id, '')), 30), 'ETL_USER') AS user_id, requested_ts
    FROM comment_requests
), checked_requests AS (
    SELECT *, CASE WHEN action IS NULL OR action NOT IN ('Insert', 'Delete') THEN 'bad_action'
                   WHEN person_id IS NULL THEN 'null_person'
                   WHEN level_code IS NULL THEN 'null_level'
                   WHEN term_code IS NULL THEN 'null_term' END AS fault
    FROM requests

-- Source and target, made comparable.
), latest AS (
    SELECT * FROM versions v
    WHERE seq_no = (SELECT max(seq_no) FROM versions o
                    WHERE o.person_id = v.person_id AND o.term_code = v.term_code)
), expected AS (
    SELECT person_id, term_code, written AS payload FROM latest WHERE term_code >= '201240'
), in_scope AS (
    SELECT * FROM comments WHERE term_code >= '201240'
), stale AS (
    SELECT person_id, term_code, payload FROM in_scope EXCEPT SELECT * FROM expected
), missing AS (
    SELECT * FROM expected EXCEPT SELECT person_id, term_code, payload FROM in_scope
), rated AS (
    SELECT c.*, e.payload AS due, e.person_id IS NOT NULL AS has_withdrawal,
           e.person_id IS NULL OR c.payload IS DISTINCT FROM e.payload AS is_stale
    FROM in_scope c LEFT JOIN expected e USING (person_id, term_code)
), states AS (
    SELECT person_id, term_code,
           CASE WHEN count(e.person_id) = 0 THEN 'orphan'
                WHEN count(j.person_id) = 0 THEN 'uncommented'
                WHEN NOT bool_or(is_stale) THEN 'in_sync'
                WHEN bool_and(is_stale) THEN 'wrong'
                ELSE 'mixed' END AS state
    FROM expected e FULL JOIN rated j USING (person_id, term_code)
    GROUP BY ALL
), in_force AS (
    SELECT w.person_id, w.term_code, l.term_code_eff, l.level_code
    FROM latest w JOIN levels l ON l.person_id = w.person_id AND l.term_code_eff <= w.term_code
    QUALIFY l.term_code_eff = max(l.term_code_eff) OVER (PARTITION BY w.person_id, w.term_code)

-- One run of the sync, worked out for all terms alike and then limited to those from the cutoff.
), all_removed AS (
    SELECT c.* FROM comments c
    SEMI JOIN (SELECT person_id, term_code, payload FROM comments
               EXCEPT SELECT person_id, term_code, written FROM latest) USING (person_id, term_code)
    SEMI JOIN people USING (person_id)
    WHERE comment_text IS NOT NULL
), all_needed AS (
    SELECT person_id, level_code, term_code, concat('Withdrawal Date ', written) AS comment_text,
           'ETL_USER' AS user_id, TIMESTAMP '2024-01-15 13:04:05' AS activity_ts, written AS payload
    FROM (SELECT person_id, term_code, written FROM latest
          EXCEPT
          SELECT person_id, term_code, payload
          FROM (SELECT * FROM comments EXCEPT ALL SELECT * FROM all_removed))
    JOIN in_force USING (person_id, term_code)
    SEMI JOIN people USING (person_id)
), removed AS (
    SELECT * FROM all_removed WHERE term_code >= '201240'
), needed AS (
    SELECT * FROM all_needed WHERE term_code >= '201240'
), added AS (
    SELECT DISTINCT * FROM needed WHERE level_code IS NOT NULL
), synced AS (
    (SELECT * FROM comments EXCEPT ALL SELECT * FROM removed) UNION ALL SELECT * FROM added
), attempts AS (
    SELECT person_id, external_id, display_name, level_code, term_code, comment_text
    FROM needed JOIN versions USING (person_id, term_code) JOIN people USING (person_id)
), changes AS (
    SELECT 'Delete' AS action, person_id, level_code, term_code, comment_text FROM removed
    UNION
    SELECT 'Insert', person_id, level_code, term_code, comment_text FROM added
), totals AS (
    SELECT count(*) FILTER (action = 'Insert') AS inserted,
           count(*) FILTER (action = 'Delete') AS deleted,
           (SELECT count(*) FROM attempts WHERE level_code IS NULL) AS errors,
           count(*) AS processed
    FROM changes

-- Its reports.
), ordered_changes AS (
    SELECT row_number() OVER (ORDER BY action, display_name, term_code DESC, person_id,
                                       level_code, comment_text) AS position,
           person_id, external_id, display_name, level_code, term_code, comment_text, action
    FROM changes
    JOIN (SELECT DISTINCT ON (person_id) * FROM people ORDER BY display_name, external_id)
         USING (person_id)
), detail_lines AS (
    SELECT line_no, line
    FROM totals, (VALUES
        (1, repeat('-', 110)),
        (2, concat(rpad('Transaction', 13, ' '), rpad('Student Name', 32, ' '),
                   rpad('Student D#', 12, ' '), rpad('Term Code', 11, ' '),
                   rpad('Level Code', 13, ' '), rpad('Transcript Comment', 32, ' '))),
        (3, repeat('-', 110))) heading(line_no, line)
    WHERE processed + errors > 0
    UNION ALL
    SELECT 1, rpad('No record is processed by SYNC', 110, '-')
    FROM totals WHERE processed + errors = 0
    UNION ALL
    SELECT position + 3,
           concat(rpad(action, 13, ' '), rpad(display_name, 32, ' '), rpad(external_id, 12, ' '),
                  rpad(term_code, 11, ' '), rpad(level_code, 13, ' '),
                  rpad(left(comment_text, 30), 32, ' '))
    FROM ordered_changes
), error_lines AS (
    SELECT 1 AS line_no, rpad('The following records have errors:', 110, '-') AS line
    FROM totals WHERE errors > 0
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY display_name, term_code DESC, person_id, external_id),
           concat(rpad('Insert', 13, ' '), rpad(display_name, 32, ' '), rpad(external_id, 12, ' '),
                  rpad(term_code, 11, ' '), rpad('NULL', 13, ' '),
                  rpad(left(comment_text, 30), 32, ' '), ' Insert Error: level_code is null')
    FROM attempts WHERE level_code IS NULL
    UNION ALL
    SELECT errors + 2, repeat('-', 110) FROM totals WHERE errors > 0

-- The submitted runs.
), runs AS (
    SELECT run_no, count(m.run_no) AS matches,
           CASE WHEN count(m.run_no) = 0 THEN 'missing'
                WHEN count(m.run_no) > 1 THEN 'ambiguous'
                WHEN max(trim(param_value, ' ')) IN ('A', 'U') THEN 'ok'
                ELSE 'invalid' END AS status,
           CASE WHEN status = 'ok' THEN max(trim(param_value, ' ')) END AS run_mode,
           CASE WHEN status = 'ok' THEN nullif(max(m.description), '') END AS description
    FROM (SELECT DISTINCT run_no FROM run_params WHERE job = 'SYNC' AND run_no IS NOT NULL)
    LEFT JOIN (SELECT * FROM run_params JOIN param_defs USING (job, param_no)
               WHERE job = 'SYNC' AND param_no = '01') m USING (run_no)
    GROUP BY run_no
)
