SELECT *, 'Insert' AS action, ' Insert Error: level_code is null' AS error
FROM attempts WHERE level_code IS NULL
