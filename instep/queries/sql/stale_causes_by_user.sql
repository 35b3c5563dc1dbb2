SELECT user_id,
       CASE WHEN payload IS NULL THEN 'blank'
            WHEN NOT regexp_full_match(payload, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') THEN 'other_text'
            WHEN NOT has_withdrawal THEN 'no_withdrawal'
            WHEN upper(payload) = upper(due) THEN 'month_case'
            WHEN EXISTS (SELECT 1 FROM versions v
                         WHERE v.person_id = j.person_id AND v.term_code = j.term_code
                           AND upper(v.written) = upper(j.payload)) THEN 'superseded'
            ELSE 'wrong_date' END AS cause,
       count(*) AS comment_rows, count(DISTINCT person_id) AS persons
FROM rated j WHERE is_stale
GROUP BY ALL
