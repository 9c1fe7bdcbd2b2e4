-- weekly_volume: reference statement of the query's result, for tests.
SELECT CAST(isoyear(txn_date) AS INTEGER) AS iso_year, CAST(weekofyear(txn_date) AS INTEGER) AS iso_week, COUNT(tracking_id) AS packages, CAST(SUM(total_charge) AS DECIMAL(18,2)) AS total_cost FROM ships WHERE txn_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
