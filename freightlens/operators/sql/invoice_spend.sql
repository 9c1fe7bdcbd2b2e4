-- invoice_spend: reference statement of the query's result, for tests.
SELECT i.invoice_number, i.account_number, i.invoice_date, COALESCE(l.lines, 0) AS lines, COALESCE(l.packages, 0) AS packages,
 CAST(COALESCE(l.billed, 0) AS DECIMAL(18,2)) AS billed_total, CAST(COALESCE(l.credits, 0) AS DECIMAL(18,2)) AS credits_total
FROM invoices i LEFT JOIN (SELECT invoice_number, COUNT(*) AS lines, COUNT(DISTINCT tracking_id) AS packages,
 SUM(CASE WHEN charge_class IN ('FRT','FSC','ACC') THEN net_amount END) AS billed,
 SUM(CASE WHEN charge_class IN ('FRT','FSC','ACC') AND net_amount < 0 THEN net_amount END) AS credits
 FROM clean GROUP BY invoice_number) l USING (invoice_number)
