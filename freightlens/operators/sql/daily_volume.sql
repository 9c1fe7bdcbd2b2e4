-- daily_volume: reference statement of the query's result, for tests.
SELECT txn_date AS ship_date, COUNT(tracking_id) AS packages, CAST(SUM(total_charge) AS DECIMAL(18,2)) AS total_cost FROM ships WHERE txn_date IS NOT NULL GROUP BY txn_date ORDER BY ship_date
