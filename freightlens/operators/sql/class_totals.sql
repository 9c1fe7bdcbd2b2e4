-- class_totals: reference statement of the query's result, for tests.
SELECT tracking_id, charge_class, COUNT(*) AS lines, CAST(SUM(net_amount) AS DECIMAL(18,2)) AS total_amount FROM valid GROUP BY tracking_id, charge_class
