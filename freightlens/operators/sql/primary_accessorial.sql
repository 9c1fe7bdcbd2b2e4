-- primary_accessorial: reference statement of the query's result, for tests.
SELECT tracking_id, arg_max_null(charge_desc, (net_amount, -line_seq)) AS primary_accessorial, arg_max_null(net_amount, (net_amount, -line_seq)) AS amount FROM valid WHERE charge_class = 'ACC' GROUP BY tracking_id
