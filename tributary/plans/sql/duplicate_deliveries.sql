-- Change records delivered more than once.
SELECT op, replicadmstimestamp, invoiceid, itemid, category, price, quantity, orderdate, destinationstate,
       shippingtype, referral, COUNT(*) AS copies,
       COUNT(DISTINCT landing_file || chr(1) || CAST(file_modified AS VARCHAR)) AS files
FROM order_changes
GROUP BY op, replicadmstimestamp, invoiceid, itemid, category, price, quantity, orderdate, destinationstate,
         shippingtype, referral
HAVING COUNT(*) > 1
