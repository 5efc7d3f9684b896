-- Rows and keys per destination-state partition.
SELECT destinationstate, COUNT(*) AS rows, COUNT(DISTINCT CAST(invoiceid AS VARCHAR) || ':' || CAST(itemid AS VARCHAR)) AS keys FROM silver_orders GROUP BY destinationstate
