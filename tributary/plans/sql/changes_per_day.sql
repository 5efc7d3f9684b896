-- Daily change volume by operation.
SELECT CAST(replicadmstimestamp AS DATE) AS day, op, COUNT(*) AS changes, COUNT(DISTINCT CAST(invoiceid AS VARCHAR) || ':' || CAST(itemid AS VARCHAR)) AS keys
FROM order_changes GROUP BY CAST(replicadmstimestamp AS DATE), op
