-- load_audit: reference statement of the query's result, for tests.
SELECT COUNT(*) AS lines_loaded, COUNT(DISTINCT tracking_id) AS packages_loaded,
 COUNT(*) FILTER (WHERE charge_class IN ('FRT','FSC','ACC')) AS billable_lines,
 COUNT(DISTINCT CASE WHEN charge_class IN ('FRT','FSC','ACC') AND NOT COALESCE(zone BETWEEN 1 AND 8, false) THEN tracking_id END) AS packages_with_invalid_zone,
 COUNT(DISTINCT CASE WHEN charge_class IN ('FRT','FSC','ACC') AND zone BETWEEN 1 AND 8 THEN COALESCE(tracking_id, chr(0)) END) AS packages_kept,
 CAST(COALESCE(SUM(net_amount) FILTER (WHERE charge_class = 'FRT' AND zone BETWEEN 1 AND 8), 0) AS DECIMAL(18,2)) AS total_freight,
 CAST(COALESCE(SUM(net_amount) FILTER (WHERE charge_class = 'FSC' AND zone BETWEEN 1 AND 8), 0) AS DECIMAL(18,2)) AS total_fuel,
 CAST(COALESCE(SUM(net_amount) FILTER (WHERE charge_class = 'ACC' AND zone BETWEEN 1 AND 8), 0) AS DECIMAL(18,2)) AS total_accessorial,
 CAST(COALESCE(SUM(net_amount) FILTER (WHERE charge_class IN ('FRT','FSC','ACC') AND zone BETWEEN 1 AND 8), 0) AS DECIMAL(18,2)) AS total_invoice
FROM clean
