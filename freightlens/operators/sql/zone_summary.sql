-- zone_summary: reference statement of the query's result, for tests.
WITH z AS (SELECT zone, COUNT(tracking_id) AS packages, CAST(SUM(total_charge) AS DECIMAL(18,2)) AS total_cost,
 (CASE WHEN (COUNT(total_charge)) IS NULL OR (SUM(total_charge)) IS NULL OR (COUNT(total_charge)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(total_charge)) * 10000 AS HUGEINT)) * sign(CAST((COUNT(total_charge)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(total_charge)) * 10000 AS HUGEINT)) * 100 + abs(CAST((COUNT(total_charge)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(total_charge)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.01' AS DECIMAL(3,2)) END) AS avg_cost, (CASE WHEN (COUNT(billed_weight)) IS NULL OR (SUM(billed_weight)) IS NULL OR (COUNT(billed_weight)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(billed_weight)) * 10000 AS HUGEINT)) * sign(CAST((COUNT(billed_weight)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(billed_weight)) * 10000 AS HUGEINT)) * 100 + abs(CAST((COUNT(billed_weight)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(billed_weight)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.01' AS DECIMAL(3,2)) END) AS avg_weight, (CASE WHEN (COUNT(has_accessorial)) IS NULL OR (SUM(has_accessorial)) IS NULL OR (COUNT(has_accessorial)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(has_accessorial)) * 10000 AS HUGEINT)) * sign(CAST((COUNT(has_accessorial)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(has_accessorial)) * 10000 AS HUGEINT)) * 100 + abs(CAST((COUNT(has_accessorial)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(has_accessorial)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.01' AS DECIMAL(3,2)) END) AS pct_with_acc
 FROM ships WHERE zone IS NOT NULL GROUP BY zone)
SELECT *, (CASE WHEN ((SELECT SUM(packages) FROM z)) IS NULL OR (100 * (packages)) IS NULL OR ((SELECT SUM(packages) FROM z)) = 0 THEN NULL ELSE CAST((sign(CAST((100 * (packages)) * 10000 AS HUGEINT)) * sign(CAST(((SELECT SUM(packages) FROM z)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((100 * (packages)) * 10000 AS HUGEINT)) * 10 + abs(CAST(((SELECT SUM(packages) FROM z)) * 10000 AS HUGEINT))) // (2 * abs(CAST(((SELECT SUM(packages) FROM z)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.1' AS DECIMAL(2,1)) END) AS pct_of_volume FROM z ORDER BY zone
