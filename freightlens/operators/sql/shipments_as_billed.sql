-- shipments_as_billed: reference statement of the query's result, for tests.
SELECT * FROM bships
