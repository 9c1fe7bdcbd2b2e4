-- origin_switch_by_region: reference statement of the query's result, for tests.
WITH sp AS (SELECT tracking_id, SUM(gross_change) AS change FROM origin_scenario WHERE tracking_id IS NOT NULL GROUP BY tracking_id),
m AS (SELECT s.region, s.total_charge, sp.change FROM ships s JOIN sp USING (tracking_id))
SELECT region, COUNT(*) AS packages, CAST(SUM(total_charge) AS DECIMAL(18,2)) AS current_cost, CAST(SUM(change) AS DECIMAL(18,2)) AS total_gross_change,
 (CASE WHEN (SUM(total_charge)) IS NULL OR (100 * (SUM(change))) IS NULL OR (SUM(total_charge)) = 0 THEN NULL ELSE CAST((sign(CAST((100 * (SUM(change))) * 10000 AS HUGEINT)) * sign(CAST((SUM(total_charge)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((100 * (SUM(change))) * 10000 AS HUGEINT)) * 10 + abs(CAST((SUM(total_charge)) * 10000 AS HUGEINT))) // (2 * abs(CAST((SUM(total_charge)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.1' AS DECIMAL(2,1)) END) AS pct_change,
 CASE WHEN SUM(change) < 0 THEN 'Savings — Use TX' WHEN SUM(change) > 0 THEN 'Cost Increase — Keep NJ' ELSE 'Neutral' END AS recommendation
 FROM m GROUP BY region ORDER BY total_gross_change NULLS LAST, region
