WITH loaded AS (
    SELECT *, CASE WHEN activity_ts < DATE '2020-06-01' THEN 1
                   WHEN activity_ts < DATE '2023-12-01' THEN 2 ELSE 3 END AS part
    FROM withdrawals
), stored AS (
    SELECT load_no, max(seq_no) FILTER (part < load_no) AS earlier,
           max(seq_no) FILTER (part = load_no) AS offered,
           arg_max(eff_date IS NULL, seq_no) AS undated
    FROM (VALUES (1), (2), (3)) loads(load_no) JOIN loaded ON part <= load_no
    GROUP BY load_no, person_id, term_code
)
SELECT load_no, count(offered) FILTER (earlier IS NULL) AS inserted,
       count(*) FILTER (offered > earlier) AS updated,
       count(*) FILTER (offered <= earlier) AS ignored,
       count(undated) AS table_rows, count(*) FILTER (undated) AS undated_rows
FROM (VALUES (1), (2), (3)) loads(load_no) LEFT JOIN stored USING (load_no)
GROUP BY load_no
