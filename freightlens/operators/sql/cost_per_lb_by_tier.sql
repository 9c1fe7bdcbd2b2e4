-- cost_per_lb_by_tier: reference statement of the query's result, for tests.
SELECT weight_tier, COUNT(*) AS packages, CAST(SUM(total_charge) AS DECIMAL(18,2)) AS total_cost,
 CAST(SUM(billed_weight) AS DECIMAL(18,3)) AS total_weight, (CASE WHEN (SUM(billed_weight)) IS NULL OR (SUM(total_charge)) IS NULL OR (SUM(billed_weight)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(total_charge)) * 10000 AS HUGEINT)) * sign(CAST((SUM(billed_weight)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(total_charge)) * 10000 AS HUGEINT)) * 10000 + abs(CAST((SUM(billed_weight)) * 10000 AS HUGEINT))) // (2 * abs(CAST((SUM(billed_weight)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.0001' AS DECIMAL(5,4)) END) AS cost_per_lb
 FROM ships WHERE weight_tier IS NOT NULL GROUP BY weight_tier
 ORDER BY list_position(['Under 1 lb', '1–5 lbs', '5–20 lbs', '20+ lbs'], weight_tier)
