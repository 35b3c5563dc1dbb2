SELECT term_code, count(*) FILTER (state = 'in_sync') AS in_sync,
       count(*) FILTER (state = 'uncommented') AS uncommented,
       count(*) FILTER (state = 'wrong') AS wrong, count(*) FILTER (state = 'mixed') AS mixed,
       count(*) FILTER (state = 'orphan') AS orphan,
       count(*) FILTER (state <> 'in_sync') / count(*) AS drift_rate
FROM states GROUP BY term_code
