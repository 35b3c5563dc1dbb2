SELECT term_code, list(lag ORDER BY lag) AS lags
FROM (
    SELECT person_id, term_code,
           floor((epoch_us(min(c.activity_ts)) - epoch_us(min(w.activity_ts))) / 1e6)::BIGINT AS lag
    FROM rated c JOIN latest w USING (person_id, term_code)
    WHERE NOT is_stale AND w.activity_ts IS NOT NULL
    GROUP BY ALL
)
GROUP BY term_code
