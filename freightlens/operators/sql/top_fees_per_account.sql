-- top_fees_per_account: reference statement of the query's result, for tests.
SELECT account_number, CAST(rank AS INTEGER) AS rank, charge_desc, lines, total FROM (
 SELECT account_number, charge_desc, COUNT(*) AS lines, CAST(SUM(net_amount) AS DECIMAL(18,2)) AS total,
 row_number() OVER (PARTITION BY account_number ORDER BY SUM(net_amount) DESC, charge_desc) AS rank
 FROM clean WHERE charge_class = 'ACC' AND charge_desc IS NOT NULL GROUP BY account_number, charge_desc) t WHERE rank <= 3 ORDER BY account_number, rank
