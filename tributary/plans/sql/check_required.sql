-- Null counts of the required columns of the current-state table.
WITH req AS (SELECT field_name FROM schema_fields WHERE schema_name = 'silver_orders' AND starts_with(trim(avro_type), '"')
             UNION SELECT 'invoiceid' UNION SELECT 'itemid'),
c AS (SELECT 'invoiceid' AS column_name, COUNT(*) FILTER (WHERE invoiceid IS NULL) AS null_rows FROM silver_orders
      UNION ALL SELECT 'itemid', COUNT(*) FILTER (WHERE itemid IS NULL) FROM silver_orders
      UNION ALL SELECT 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM silver_orders
      UNION ALL SELECT 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM silver_orders
      UNION ALL SELECT 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM silver_orders
      UNION ALL SELECT 'orderdate', COUNT(*) FILTER (WHERE orderdate IS NULL) FROM silver_orders
      UNION ALL SELECT 'destinationstate', COUNT(*) FILTER (WHERE destinationstate IS NULL) FROM silver_orders
      UNION ALL SELECT 'shippingtype', COUNT(*) FILTER (WHERE shippingtype IS NULL) FROM silver_orders
      UNION ALL SELECT 'referral', COUNT(*) FILTER (WHERE referral IS NULL) FROM silver_orders)
SELECT c.column_name, c.null_rows FROM c JOIN req ON req.field_name = c.column_name
