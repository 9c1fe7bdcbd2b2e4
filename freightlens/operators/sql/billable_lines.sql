-- billable_lines: reference statement of the query's result, for tests.
SELECT * FROM charge_lines WHERE charge_class IN ('FRT', 'FSC', 'ACC')
