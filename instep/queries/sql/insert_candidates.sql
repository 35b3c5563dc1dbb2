SELECT *, count(*) AS attempts FROM attempts GROUP BY ALL
