-- package_attribute_conflicts: reference statement of the query's result, for tests.
SELECT tracking_id, COUNT(DISTINCT zone) AS zone_values, COUNT(DISTINCT billed_weight) AS weight_values, COUNT(DISTINCT receiver_state) AS state_values, COUNT(*) AS lines FROM billable WHERE tracking_id IS NOT NULL GROUP BY tracking_id HAVING zone_values >= 2 OR weight_values >= 2 OR state_values >= 2
