-- special_zone_exclusions: reference statement of the query's result, for tests.
SELECT tracking_id, COUNT(*) FILTER (WHERE NOT COALESCE(zone BETWEEN 1 AND 8, false)) AS excluded_lines, CAST(SUM(CASE WHEN NOT COALESCE(zone BETWEEN 1 AND 8, false) THEN net_amount END) AS DECIMAL(18,2)) AS excluded_amount, bool_or(COALESCE(zone BETWEEN 1 AND 8, false)) AS kept FROM billable WHERE tracking_id IS NOT NULL GROUP BY tracking_id HAVING excluded_lines > 0
