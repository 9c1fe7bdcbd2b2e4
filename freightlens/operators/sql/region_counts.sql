-- region_counts: reference statement of the query's result, for tests.
SELECT region, COUNT(*) AS count FROM ships GROUP BY region ORDER BY count DESC, region
