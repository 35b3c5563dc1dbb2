SELECT term_code, level_code, count(*) AS persons, count(*) FILTER (eff_date IS NULL) AS undated,
       count(*) FILTER (version_count > 1) AS revised
FROM latest
JOIN (SELECT person_id, term_code, count(*) AS version_count FROM withdrawals GROUP BY ALL)
     USING (person_id, term_code)
LEFT JOIN (SELECT DISTINCT * FROM in_force) USING (person_id, term_code)
WHERE term_code >= '201240'
GROUP BY ALL
