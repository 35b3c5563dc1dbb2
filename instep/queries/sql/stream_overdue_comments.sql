SELECT v.person_id, v.term_code, seq_no, v.activity_ts + INTERVAL 168 HOUR AS deadline,
       min(c.activity_ts) AS first_comment_ts
FROM versions v
LEFT JOIN comments c
       ON c.person_id = v.person_id AND c.term_code = v.term_code AND c.payload = v.written
WHERE v.term_code >= '201240' AND eff_date IS NOT NULL AND v.activity_ts IS NOT NULL
GROUP BY ALL
HAVING first_comment_ts IS NULL OR first_comment_ts > deadline
