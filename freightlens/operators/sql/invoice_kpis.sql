-- invoice_kpis: reference statement of the query's result, for tests.
SELECT COUNT(*) AS total_packages, CAST(SUM(freight_charge) AS DECIMAL(18,2)) AS total_freight,
 CAST(SUM(fuel_surcharge) AS DECIMAL(18,2)) AS total_fuel, CAST(SUM(accessorial_total) AS DECIMAL(18,2)) AS total_accessorial,
 CAST(SUM(total_charge) AS DECIMAL(18,2)) AS total_invoice, (CASE WHEN (COUNT(total_charge)) IS NULL OR (SUM(total_charge)) IS NULL OR (COUNT(total_charge)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(total_charge)) * 10000 AS HUGEINT)) * sign(CAST((COUNT(total_charge)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(total_charge)) * 10000 AS HUGEINT)) * 10000 + abs(CAST((COUNT(total_charge)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(total_charge)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.0001' AS DECIMAL(5,4)) END) AS avg_cost_per_pkg,
 (CASE WHEN (COUNT(billed_weight)) IS NULL OR (SUM(billed_weight)) IS NULL OR (COUNT(billed_weight)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(billed_weight)) * 10000 AS HUGEINT)) * sign(CAST((COUNT(billed_weight)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(billed_weight)) * 10000 AS HUGEINT)) * 100 + abs(CAST((COUNT(billed_weight)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(billed_weight)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.01' AS DECIMAL(3,2)) END) AS avg_weight_lbs, (CASE WHEN (COUNT(has_accessorial)) IS NULL OR (100 * (SUM(has_accessorial))) IS NULL OR (COUNT(has_accessorial)) = 0 THEN NULL ELSE CAST((sign(CAST((100 * (SUM(has_accessorial))) * 10000 AS HUGEINT)) * sign(CAST((COUNT(has_accessorial)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((100 * (SUM(has_accessorial))) * 10000 AS HUGEINT)) * 10 + abs(CAST((COUNT(has_accessorial)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(has_accessorial)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.1' AS DECIMAL(2,1)) END) AS pct_with_accessorial,
 (CASE WHEN (SUM(freight_charge)) IS NULL OR (100 * (SUM(fuel_surcharge))) IS NULL OR (SUM(freight_charge)) = 0 THEN NULL ELSE CAST((sign(CAST((100 * (SUM(fuel_surcharge))) * 10000 AS HUGEINT)) * sign(CAST((SUM(freight_charge)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((100 * (SUM(fuel_surcharge))) * 10000 AS HUGEINT)) * 10 + abs(CAST((SUM(freight_charge)) * 10000 AS HUGEINT))) // (2 * abs(CAST((SUM(freight_charge)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.1' AS DECIMAL(2,1)) END) AS fuel_pct_of_freight, (CASE WHEN (COUNT(transit_days)) IS NULL OR (SUM(transit_days)) IS NULL OR (COUNT(transit_days)) = 0 THEN NULL ELSE CAST((sign(CAST((SUM(transit_days)) * 10000 AS HUGEINT)) * sign(CAST((COUNT(transit_days)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((SUM(transit_days)) * 10000 AS HUGEINT)) * 10 + abs(CAST((COUNT(transit_days)) * 10000 AS HUGEINT))) // (2 * abs(CAST((COUNT(transit_days)) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.1' AS DECIMAL(2,1)) END) AS avg_transit_days,
 strftime(MIN(txn_date), '%Y-%m-%d') AS date_min, strftime(MAX(txn_date), '%Y-%m-%d') AS date_max FROM ships
