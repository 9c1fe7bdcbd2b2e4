-- account_spend: reference statement of the query's result, for tests.
SELECT v.account_number, a.account_name, COUNT(*) AS lines, COUNT(DISTINCT tracking_id) AS packages,
 CAST(COALESCE(SUM(net_amount) FILTER (WHERE charge_class = 'FRT'), 0) AS DECIMAL(18,2)) AS freight,
 CAST(COALESCE(SUM(net_amount) FILTER (WHERE charge_class = 'FSC'), 0) AS DECIMAL(18,2)) AS fuel,
 CAST(COALESCE(SUM(net_amount) FILTER (WHERE charge_class = 'ACC'), 0) AS DECIMAL(18,2)) AS accessorial,
 CAST(SUM(net_amount) AS DECIMAL(18,2)) AS total
FROM valid v LEFT JOIN shipper_accounts a USING (account_number) GROUP BY v.account_number, a.account_name ORDER BY total DESC, v.account_number
