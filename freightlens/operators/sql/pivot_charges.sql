-- pivot_charges: reference statement of the query's result, for tests.
SELECT tracking_id, CAST(freight_charge AS DECIMAL(18,2)) AS freight_charge, CAST(fuel_surcharge AS DECIMAL(18,2)) AS fuel_surcharge, CAST(accessorial_total AS DECIMAL(18,2)) AS accessorial_total, CAST(total_charge AS DECIMAL(18,2)) AS total_charge FROM bpkg
