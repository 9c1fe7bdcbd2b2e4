-- invoice_reloads: reference statement of the query's result, for tests.
SELECT invoice_number, COUNT(DISTINCT loaded_at) AS loads, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
 COUNT(*) AS lines, COUNT(*) FILTER (WHERE loaded_at > first_at) AS reloaded_lines
FROM (SELECT *, MIN(loaded_at) OVER (PARTITION BY invoice_number) AS first_at FROM charge_lines) t
GROUP BY invoice_number HAVING COUNT(DISTINCT loaded_at) >= 2
