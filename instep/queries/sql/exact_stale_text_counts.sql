SELECT payload, count(*) AS stale_rows
FROM rated WHERE is_stale AND payload IS NOT NULL
GROUP BY payload
