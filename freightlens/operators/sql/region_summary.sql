-- region_summary: reference statement of the query's result, for tests.
SELECT region, COUNT(tracking_id) AS packages, CAST(SUM(total_charge) AS DECIMAL(18,2)) AS total_cost, (CASE WHEN (COUNT(total_charge)) IS NULL OR (SUM(total_charge)) IS NULL OR (COUNT(total_charge)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(total_charge)) * 10000 AS HUGEINT)) * sign(CAST((COUNT(total_charge)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(total_charge)) * 10000 AS HUGEINT)) * 100 + abs(CAST((COUNT(total_charge)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(total_charge)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.01' AS DECIMAL(3,2)) END) AS avg_cost FROM ships GROUP BY region ORDER BY packages DESC, region
