SELECT person_id, level_code, term_code, comment_text,
       CASE WHEN payload IS NULL THEN 'blank' WHEN parsed_date IS NULL THEN 'invalid' ELSE 'ok' END
           AS status,
       parsed_date,
       CASE WHEN status <> 'invalid'
            THEN concat('Withdrawal Date ', strftime(parsed_date, '%d-%b-%Y')) END AS canonical_text
FROM (
    SELECT *, CASE WHEN regexp_full_match(payload, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                    AND payload NOT LIKE '%0000'
                   THEN try_strptime(payload, '%d-%b-%Y')::DATE END AS parsed_date
    FROM comments
)
