-- accessorial_summary: reference statement of the query's result, for tests.
WITH fee AS (SELECT tracking_id, charge_desc, TRY_CAST(NULLIF(regexp_extract(net_amount, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$', 1), '') AS DECIMAL(18,2)) AS amount FROM raw WHERE charge_class = 'ACC'),
f AS (SELECT charge_desc, COUNT(tracking_id) AS occurrences, COALESCE(SUM(amount), 0) AS raw_total, (CASE WHEN (COUNT(amount)) IS NULL OR (SUM(amount)) IS NULL OR (COUNT(amount)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(amount)) * 10000 AS HUGEINT)) * sign(CAST((COUNT(amount)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(amount)) * 10000 AS HUGEINT)) * 100 + abs(CAST((COUNT(amount)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(amount)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.01' AS DECIMAL(3,2)) END) AS avg_cost FROM fee WHERE charge_desc IS NOT NULL GROUP BY charge_desc)
SELECT charge_desc, occurrences, CAST(raw_total AS DECIMAL(18,2)) AS total_cost, avg_cost, (CASE WHEN ((SELECT SUM(raw_total) FROM f)) IS NULL OR (100 * (raw_total)) IS NULL OR ((SELECT SUM(raw_total) FROM f)) = 0 THEN NULL ELSE CAST((sign(CAST((100 * (raw_total)) * 10000 AS HUGEINT)) * sign(CAST(((SELECT SUM(raw_total) FROM f)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((100 * (raw_total)) * 10000 AS HUGEINT)) * 10 + abs(CAST(((SELECT SUM(raw_total) FROM f)) * 10000 AS HUGEINT))) // (2 * abs(CAST(((SELECT SUM(raw_total) FROM f)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.1' AS DECIMAL(2,1)) END) AS pct_of_acc_total FROM f ORDER BY raw_total DESC, charge_desc
