-- Missing and blank values per feed column.
SELECT 'op' AS column_name, COUNT(*) FILTER (WHERE op IS NULL) AS null_rows, COUNT(*) FILTER (WHERE regexp_full_match(op, '\s*')) AS blank_rows FROM order_changes
UNION ALL
SELECT 'replicadmstimestamp' AS column_name, COUNT(*) FILTER (WHERE replicadmstimestamp IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows FROM order_changes
UNION ALL
SELECT 'invoiceid' AS column_name, COUNT(*) FILTER (WHERE invoiceid IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows FROM order_changes
UNION ALL
SELECT 'itemid' AS column_name, COUNT(*) FILTER (WHERE itemid IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows FROM order_changes
UNION ALL
SELECT 'category' AS column_name, COUNT(*) FILTER (WHERE category IS NULL) AS null_rows, COUNT(*) FILTER (WHERE regexp_full_match(category, '\s*')) AS blank_rows FROM order_changes
UNION ALL
SELECT 'price' AS column_name, COUNT(*) FILTER (WHERE price IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows FROM order_changes
UNION ALL
SELECT 'quantity' AS column_name, COUNT(*) FILTER (WHERE quantity IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows FROM order_changes
UNION ALL
SELECT 'orderdate' AS column_name, COUNT(*) FILTER (WHERE orderdate IS NULL) AS null_rows, COUNT(*) FILTER (WHERE regexp_full_match(orderdate, '\s*')) AS blank_rows FROM order_changes
UNION ALL
SELECT 'destinationstate' AS column_name, COUNT(*) FILTER (WHERE destinationstate IS NULL) AS null_rows, COUNT(*) FILTER (WHERE regexp_full_match(destinationstate, '\s*')) AS blank_rows FROM order_changes
UNION ALL
SELECT 'shippingtype' AS column_name, COUNT(*) FILTER (WHERE shippingtype IS NULL) AS null_rows, COUNT(*) FILTER (WHERE regexp_full_match(shippingtype, '\s*')) AS blank_rows FROM order_changes
UNION ALL
SELECT 'referral' AS column_name, COUNT(*) FILTER (WHERE referral IS NULL) AS null_rows, COUNT(*) FILTER (WHERE regexp_full_match(referral, '\s*')) AS blank_rows FROM order_changes
UNION ALL
SELECT 'landing_file' AS column_name, COUNT(*) FILTER (WHERE landing_file IS NULL) AS null_rows, COUNT(*) FILTER (WHERE regexp_full_match(landing_file, '\s*')) AS blank_rows FROM order_changes
UNION ALL
SELECT 'file_modified' AS column_name, COUNT(*) FILTER (WHERE file_modified IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows FROM order_changes
