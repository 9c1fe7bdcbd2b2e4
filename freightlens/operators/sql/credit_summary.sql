-- credit_summary: reference statement of the query's result, for tests.
SELECT charge_class, charge_desc, COUNT(*) AS credit_lines, COUNT(DISTINCT tracking_id) AS packages, CAST(SUM(net_amount) AS DECIMAL(18,2)) AS credit_total FROM billable WHERE net_amount < 0 GROUP BY charge_class, charge_desc ORDER BY credit_total, charge_class NULLS LAST, charge_desc NULLS LAST
