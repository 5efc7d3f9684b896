-- Invoices all of whose lines end in a delete record, with their rows in each table.
WITH newest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid
             ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC, landing_file DESC, op DESC NULLS LAST,
                      category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn
    FROM order_changes) x
  WHERE rn = 1),
gone AS (SELECT invoiceid FROM newest GROUP BY invoiceid HAVING BOOL_AND(op IS NOT DISTINCT FROM 'D'))
SELECT invoiceid, (SELECT COUNT(*) FROM order_changes c WHERE c.invoiceid = g.invoiceid) AS removed_changes,
       (SELECT COUNT(*) FROM silver_orders s WHERE s.invoiceid = g.invoiceid) AS removed_current,
       (SELECT COUNT(*) FROM order_log l WHERE l.invoiceid = g.invoiceid) AS removed_log
FROM gone g
