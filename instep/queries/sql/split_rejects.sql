SELECT *, CASE WHEN failed_check <> 'bad_action'
               THEN ' ' || action || ' Error: ' || failed_check END AS error
FROM (
    SELECT request_id, action,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN term_code NOT IN (SELECT term_code FROM term_codes) THEN 'unknown_term'
                WHEN level_code NOT IN (SELECT level_code FROM level_codes) THEN 'unknown_level'
           END AS failed_check
    FROM checked_requests
)
