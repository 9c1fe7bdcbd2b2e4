-- transit_by_zone_group: reference statement of the query's result, for tests.
SELECT zone_group, COUNT(*) AS packages, COUNT(transit_days) AS delivered, (CASE WHEN (COUNT(transit_days)) IS NULL OR (SUM(transit_days)) IS NULL OR (COUNT(transit_days)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(transit_days)) * 10000 AS HUGEINT)) * sign(CAST((COUNT(transit_days)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(transit_days)) * 10000 AS HUGEINT)) * 100 + abs(CAST((COUNT(transit_days)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(transit_days)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.01' AS DECIMAL(3,2)) END) AS avg_transit_days,
 MAX(transit_days) AS max_transit_days FROM ships WHERE zone_group IS NOT NULL GROUP BY zone_group
 ORDER BY list_position(['Near (Z1–3)', 'Mid (Z4–6)', 'Far (Z7–8)'], zone_group)
