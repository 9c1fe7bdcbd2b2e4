-- min_attributes: reference statement of the query's result, for tests.
SELECT tracking_id, ship_date, zone, weight_lbs, state, city, zip FROM bpkg
