SELECT person_id, term_code, seq_no, eff_date,
       lag(seq_no) OVER history AS previous_seq_no, lag(eff_date) OVER history AS previous_date,
       (eff_date - previous_date)::INT AS shift_days,
       CASE WHEN eff_date IS NOT DISTINCT FROM previous_date THEN 'same'
            WHEN previous_date IS NULL THEN 'set'
            WHEN eff_date IS NULL THEN 'cleared'
            ELSE 'moved' END AS kind,
       coalesce(activity_ts < lag(activity_ts) OVER history, false) AS out_of_order
FROM withdrawals
WINDOW history AS (PARTITION BY person_id, term_code ORDER BY seq_no)
QUALIFY previous_seq_no IS NOT NULL
