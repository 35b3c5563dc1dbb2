SELECT * EXCLUDE (payload), count(*) AS copies
FROM (SELECT 'restore' AS undo, * FROM removed UNION ALL SELECT 'remove', * FROM added)
GROUP BY ALL
