-- clean_charge_lines: reference statement of the query's result, for tests.
SELECT line_seq, invoice_number, account_number, tracking_id, charge_class, charge_desc, net_amount, txn_date, delivery_date, zone, billed_weight, weight_uom, receiver_state, receiver_city, receiver_postal, receiver_country, loaded_at FROM clean
