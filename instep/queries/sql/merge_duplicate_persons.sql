WITH RECURSIVE spokes AS (
    SELECT person_id AS one, min(person_id) OVER (PARTITION BY external_id) AS other
    FROM (FROM identities UNION ALL BY NAME FROM intake_identities)
    WHERE person_id IS NOT NULL AND external_id NOT IN ('', 'S000000000')
    UNION
    SELECT least(person_id, other_person_id), greatest(person_id, other_person_id)
    FROM duplicate_reviews
    GROUP BY ALL HAVING count(*) FILTER (same_student) > count(*) FILTER (NOT same_student)
), links AS (
    SELECT one, other FROM spokes UNION SELECT other, one FROM spokes
), labels(person_id, survivor_id) USING KEY (person_id) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(changed.survivor_id)
    FROM labels changed
    JOIN links ON one = changed.person_id
    JOIN recurring.labels held ON held.person_id = other
    WHERE changed.survivor_id < held.survivor_id
    GROUP BY other
), withdrawn AS (
    SELECT DISTINCT survivor_id, person_id, term_code FROM withdrawals JOIN labels USING (person_id)
)
SELECT coalesce(survivor_id, person_id) AS person_id, nullif(level_code, '') AS level_code,
       nullif(term_code, '') AS term_code, nullif(comment_text, '') AS comment_text,
       nullif(user_id, '') AS user_id, activity_ts, c.person_id AS former_person_id,
       coalesce((SELECT bool_and(w.person_id <> c.person_id) FROM withdrawn w
                 WHERE w.survivor_id = labels.survivor_id
                   AND w.term_code = nullif(c.term_code, '')), false) AS reunited
FROM (FROM transcript_comments UNION ALL BY NAME FROM intake_comments) c
LEFT JOIN labels USING (person_id)
