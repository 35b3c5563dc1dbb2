SELECT action, term_code,
       row_number() OVER (stratum ORDER BY person_id, level_code, comment_text) AS position,
       person_id, level_code, comment_text, count(*) OVER stratum AS stratum_size
FROM changes
WINDOW stratum AS (PARTITION BY action, term_code)
QUALIFY position % 100 = 1
