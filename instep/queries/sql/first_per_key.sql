SELECT * EXCLUDE (payload), count(*) OVER same_key AS copies
FROM comments
WINDOW same_key AS (PARTITION BY person_id, level_code, term_code, comment_text)
QUALIFY row_number() OVER (same_key ORDER BY activity_ts, user_id) = 1
