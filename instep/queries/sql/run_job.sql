SELECT run_no, CASE WHEN run_no IS NULL THEN 'refused' ELSE 'finished' END AS status, totals.*
FROM (SELECT max(run_no) AS run_no FROM runs WHERE run_mode = 'U')
LEFT JOIN totals ON run_no IS NOT NULL
