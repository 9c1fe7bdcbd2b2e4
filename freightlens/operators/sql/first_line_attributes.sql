-- first_line_attributes: reference statement of the query's result, for tests.
SELECT tracking_id, txn_date, delivery_date, zone, billed_weight, weight_uom, receiver_state, receiver_city, receiver_postal, receiver_country FROM pkg
