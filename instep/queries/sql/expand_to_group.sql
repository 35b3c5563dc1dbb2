SELECT person_id, level_code, term_code, comment_text, user_id, activity_ts, is_stale,
       stale_payloads
FROM rated
JOIN (SELECT person_id, term_code, count(*) AS stale_payloads FROM stale GROUP BY ALL)
     USING (person_id, term_code)
