SELECT activity_ts::DATE AS entry_day, count(*) AS versions,
       count(*) FILTER (term_code >= '201240') AS in_scope,
       count(*) FILTER (eff_date IS NULL) AS undated,
       count(*) FILTER (eff_date + 30 < activity_ts::DATE) AS backdated
FROM withdrawals GROUP BY ALL
