-- monthly_spend: reference statement of the query's result, for tests.
SELECT ship_month, COUNT(tracking_id) AS packages, CAST(SUM(freight_charge) AS DECIMAL(18,2)) AS freight, CAST(SUM(fuel_surcharge) AS DECIMAL(18,2)) AS fuel, CAST(SUM(accessorial_total) AS DECIMAL(18,2)) AS accessorial, CAST(SUM(total_charge) AS DECIMAL(18,2)) AS total FROM ships WHERE ship_month IS NOT NULL GROUP BY ship_month ORDER BY ship_month
