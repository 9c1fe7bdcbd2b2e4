-- Relations that the other statements start from.
WITH -- charge lines as text, missing-value tokens as null
raw AS (SELECT line_seq, CASE WHEN invoice_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE invoice_number END AS invoice_number, CASE WHEN account_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE account_number END AS account_number, CASE WHEN tracking_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE tracking_id END AS tracking_id, CASE WHEN charge_class IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE charge_class END AS charge_class, CASE WHEN charge_desc IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE charge_desc END AS charge_desc, CASE WHEN net_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE net_amount END AS net_amount, CASE WHEN txn_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE txn_date END AS txn_date, CASE WHEN delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE delivery_date END AS delivery_date, CASE WHEN zone IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE zone END AS zone, CASE WHEN billed_weight IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE billed_weight END AS billed_weight, CASE WHEN weight_uom IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE weight_uom END AS weight_uom, CASE WHEN receiver_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE receiver_state END AS receiver_state, CASE WHEN receiver_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE receiver_city END AS receiver_city, CASE WHEN receiver_postal IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE receiver_postal END AS receiver_postal, CASE WHEN receiver_country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE receiver_country END AS receiver_country, loaded_at FROM charge_lines),
-- lines with typed values
clean AS (SELECT line_seq, invoice_number, account_number, tracking_id, charge_class, charge_desc, COALESCE(TRY_CAST(NULLIF(regexp_extract(net_amount, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$', 1), '') AS DECIMAL(18,2)), 0) AS net_amount, TRY_CAST(NULLIF(regexp_extract(net_amount, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$', 1), '') AS DECIMAL(18,2)) AS amount_or_null, CASE WHEN regexp_matches(txn_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(txn_date AS TIMESTAMP) WHEN txn_date LIKE '%/%' THEN try_strptime(txn_date, '%m/%d/%Y') END AS txn_date, CASE WHEN regexp_matches(delivery_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(delivery_date AS TIMESTAMP) WHEN delivery_date LIKE '%/%' THEN try_strptime(delivery_date, '%m/%d/%Y') END AS delivery_date, CASE WHEN regexp_extract(zone, '^\s*([+-]?[0-9]+)(?:\.0*)?\s*$', 1) <> '' THEN TRY_CAST(TRY_CAST(regexp_extract(zone, '^\s*([+-]?[0-9]+)(?:\.0*)?\s*$', 1) AS DECIMAL(38,0)) AS INTEGER) WHEN regexp_matches(zone, '^\s*[+-]?\.0+\s*$') THEN 0 END AS zone, TRY_CAST(NULLIF(regexp_extract(billed_weight, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$', 1), '') AS DECIMAL(12,3)) AS billed_weight, weight_uom, receiver_state, receiver_city, substr(receiver_postal, 1, 5) AS receiver_postal, receiver_postal AS postal_full, receiver_country, loaded_at FROM raw),
-- billable lines in zones 1 to 8
valid AS (SELECT * FROM clean WHERE charge_class IN ('FRT','FSC','ACC') AND zone BETWEEN 1 AND 8),
-- packages by the validated rules
pkg AS (SELECT tracking_id, arg_min_null(txn_date, line_seq) AS txn_date, arg_min_null(delivery_date, line_seq) AS delivery_date, arg_min_null(zone, line_seq) AS zone, arg_min_null(billed_weight, line_seq) AS billed_weight, arg_min_null(weight_uom, line_seq) AS weight_uom, arg_min_null(receiver_state, line_seq) AS receiver_state, arg_min_null(receiver_city, line_seq) AS receiver_city, arg_min_null(receiver_postal, line_seq) AS receiver_postal, arg_min_null(receiver_country, line_seq) AS receiver_country, COALESCE(SUM(CASE WHEN charge_class = 'FRT' THEN net_amount END), 0) AS freight_charge, COALESCE(SUM(CASE WHEN charge_class = 'FSC' THEN net_amount END), 0) AS fuel_surcharge, COALESCE(SUM(CASE WHEN charge_class = 'ACC' THEN net_amount END), 0) AS accessorial_total, CASE WHEN COUNT(CASE WHEN charge_class = 'ACC' THEN 1 END) = 0 THEN 'None' ELSE arg_max_null(CASE WHEN charge_class = 'ACC' THEN charge_desc END, CASE WHEN charge_class = 'ACC' THEN (net_amount, -line_seq) END) END AS primary_accessorial FROM valid GROUP BY tracking_id),
-- the validated shipment table
ships AS (SELECT tracking_id, txn_date, delivery_date, zone, billed_weight, weight_uom, receiver_state, receiver_city, receiver_postal, receiver_country, CAST(freight_charge AS DECIMAL(18,2)) AS freight_charge, CAST(fuel_surcharge AS DECIMAL(18,2)) AS fuel_surcharge, CAST(accessorial_total AS DECIMAL(18,2)) AS accessorial_total, primary_accessorial, CAST(freight_charge + fuel_surcharge + accessorial_total AS DECIMAL(18,2)) AS total_charge, CASE WHEN billed_weight >= 0 AND billed_weight <= 1 THEN 'Under 1 lb' WHEN billed_weight > 1 AND billed_weight <= 5 THEN '1–5 lbs' WHEN billed_weight > 5 AND billed_weight <= 20 THEN '5–20 lbs' WHEN billed_weight > 20 AND billed_weight <= 300 THEN '20+ lbs' END AS weight_tier, CASE WHEN zone BETWEEN 1 AND 3 THEN 'Near (Z1–3)' WHEN zone BETWEEN 4 AND 6 THEN 'Mid (Z4–6)' WHEN zone BETWEEN 7 AND 8 THEN 'Far (Z7–8)' END AS zone_group, (CASE WHEN (billed_weight) IS NULL OR (freight_charge + fuel_surcharge + accessorial_total) IS NULL OR (billed_weight) = 0 THEN NULL ELSE CAST((sign(CAST((freight_charge + fuel_surcharge + accessorial_total) * 10000 AS HUGEINT)) * sign(CAST((billed_weight) * 10000 AS HUGEINT)) * ((2 * abs(CAST((freight_charge + fuel_surcharge + accessorial_total) * 10000 AS HUGEINT)) * 10000 + abs(CAST((billed_weight) * 10000 AS HUGEINT))) // (2 * abs(CAST((billed_weight) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.0001' AS DECIMAL(5,4)) END) AS cost_per_lb, (CASE WHEN (freight_charge) IS NULL OR (fuel_surcharge) IS NULL OR (freight_charge) = 0 THEN NULL ELSE CAST((sign(CAST((fuel_surcharge) * 10000 AS HUGEINT)) * sign(CAST((freight_charge) * 10000 AS HUGEINT)) * ((2 * abs(CAST((fuel_surcharge) * 10000 AS HUGEINT)) * 10000 + abs(CAST((freight_charge) * 10000 AS HUGEINT))) // (2 * abs(CAST((freight_charge) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.0001' AS DECIMAL(5,4)) END) AS fuel_rate_pct, CASE WHEN accessorial_total > 0 THEN 1 ELSE 0 END AS has_accessorial, CAST(floor(epoch_us(delivery_date - txn_date) / 86400000000.0) AS INTEGER) AS transit_days, strftime(txn_date, '%Y-%m') AS ship_month, CAST(weekofyear(txn_date) AS INTEGER) AS ship_week, CASE WHEN receiver_state IN ('CT', 'DE', 'MA', 'MD', 'ME', 'NH', 'NJ', 'NY', 'PA', 'RI', 'VT') THEN 'Northeast' WHEN receiver_state IN ('AL', 'AR', 'FL', 'GA', 'KY', 'LA', 'MS', 'NC', 'SC', 'TN', 'VA', 'WV') THEN 'Southeast' WHEN receiver_state IN ('IA', 'IL', 'IN', 'KS', 'MI', 'MN', 'MO', 'ND', 'NE', 'OH', 'SD', 'WI') THEN 'Midwest' WHEN receiver_state IN ('OK', 'TX') THEN 'South' WHEN receiver_state IN ('AK', 'AZ', 'CA', 'CO', 'HI', 'ID', 'MT', 'NM', 'NV', 'OR', 'UT', 'WA', 'WY') THEN 'West' ELSE 'Other' END AS region FROM pkg),
-- lines of the classes that carry money
billable AS (SELECT * FROM clean WHERE charge_class IN ('FRT','FSC','ACC')),
-- packages by the as-billed rules
bpkg AS (SELECT tracking_id, MIN(txn_date) AS ship_date, MIN(zone) AS zone, MIN(billed_weight) AS weight_lbs, MIN(receiver_state) AS state, MIN(receiver_city) AS city, MIN(postal_full) AS zip, SUM(CASE WHEN charge_class = 'FRT' THEN amount_or_null ELSE 0 END) AS freight_charge, SUM(CASE WHEN charge_class = 'FSC' THEN amount_or_null ELSE 0 END) AS fuel_surcharge, SUM(CASE WHEN charge_class = 'ACC' THEN amount_or_null ELSE 0 END) AS accessorial_total, SUM(amount_or_null) AS total_charge, CASE WHEN COUNT(CASE WHEN charge_class = 'ACC' THEN 1 END) = 0 THEN 'None' ELSE arg_max_null(CASE WHEN charge_class = 'ACC' THEN charge_desc END, CASE WHEN charge_class = 'ACC' THEN (COALESCE(amount_or_null, 0), -line_seq) END) END AS primary_accessorial FROM billable GROUP BY tracking_id),
-- the as-billed shipment relation
bships AS (SELECT tracking_id, ship_date, zone, weight_lbs, state, city, zip, CAST(freight_charge AS DECIMAL(18,2)) AS freight_charge, CAST(fuel_surcharge AS DECIMAL(18,2)) AS fuel_surcharge, CAST(accessorial_total AS DECIMAL(18,2)) AS accessorial_total, CAST(total_charge AS DECIMAL(18,2)) AS total_charge, (CASE WHEN (weight_lbs) IS NULL OR (total_charge) IS NULL OR (weight_lbs) = 0 THEN NULL ELSE CAST((sign(CAST((total_charge) * 10000 AS HUGEINT)) * sign(CAST((weight_lbs) * 10000 AS HUGEINT)) * ((2 * abs(CAST((total_charge) * 10000 AS HUGEINT)) * 10000 + abs(CAST((weight_lbs) * 10000 AS HUGEINT))) // (2 * abs(CAST((weight_lbs) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.0001' AS DECIMAL(5,4)) END) AS cost_per_lb, (CASE WHEN (freight_charge) IS NULL OR (100 * (fuel_surcharge)) IS NULL OR (freight_charge) = 0 THEN NULL ELSE CAST((sign(CAST((100 * (fuel_surcharge)) * 10000 AS HUGEINT)) * sign(CAST((freight_charge) * 10000 AS HUGEINT)) * ((2 * abs(CAST((100 * (fuel_surcharge)) * 10000 AS HUGEINT)) * 10 + abs(CAST((freight_charge) * 10000 AS HUGEINT))) // (2 * abs(CAST((freight_charge) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.1' AS DECIMAL(2,1)) END) AS fuel_pct, (CASE WHEN (total_charge) IS NULL OR (100 * (accessorial_total)) IS NULL OR (total_charge) = 0 THEN NULL ELSE CAST((sign(CAST((100 * (accessorial_total)) * 10000 AS HUGEINT)) * sign(CAST((total_charge) * 10000 AS HUGEINT)) * ((2 * abs(CAST((100 * (accessorial_total)) * 10000 AS HUGEINT)) * 10 + abs(CAST((total_charge) * 10000 AS HUGEINT))) // (2 * abs(CAST((total_charge) * 10000 AS HUGEINT))))) AS DECIMAL(18,0)) * CAST('0.1' AS DECIMAL(2,1)) END) AS acc_pct, CASE WHEN weight_lbs < 1 THEN 'Under 1 lb' WHEN weight_lbs < 5 THEN '1–5 lbs' WHEN weight_lbs < 20 THEN '5–20 lbs' ELSE '20+ lbs' END AS weight_tier, CASE WHEN zone BETWEEN 1 AND 3 THEN 'Near (Z1–3)' WHEN zone BETWEEN 4 AND 6 THEN 'Mid (Z4–6)' ELSE 'Far (Z7–8)' END AS zone_group, CASE WHEN state IN ('CT', 'DE', 'MA', 'MD', 'ME', 'NH', 'NJ', 'NY', 'PA', 'RI', 'VT') THEN 'Northeast' WHEN state IN ('AL', 'AR', 'FL', 'GA', 'KY', 'LA', 'MS', 'NC', 'SC', 'TN', 'VA', 'WV') THEN 'Southeast' WHEN state IN ('IA', 'IL', 'IN', 'KS', 'MI', 'MN', 'MO', 'ND', 'NE', 'OH', 'SD', 'WI') THEN 'Midwest' WHEN state IN ('OK', 'TX') THEN 'South' WHEN state IN ('AK', 'AZ', 'CA', 'CO', 'HI', 'ID', 'MT', 'NM', 'NV', 'OR', 'UT', 'WA', 'WY') THEN 'West' ELSE 'West' END AS region, CASE WHEN accessorial_total > 0 THEN 1 ELSE 0 END AS has_accessorial, primary_accessorial FROM bpkg)
