-- Keys that several distinct undeduplicated change rows would match in the target.
WITH d AS (SELECT DISTINCT invoiceid, itemid, category, price, quantity, orderdate, destinationstate,
                  shippingtype, referral FROM order_changes),
c AS (SELECT invoiceid, itemid, COUNT(*) AS source_rows FROM d GROUP BY invoiceid, itemid HAVING COUNT(*) > 1),
t AS (SELECT invoiceid, itemid, COUNT(*) AS target_rows FROM silver_orders GROUP BY invoiceid, itemid)
SELECT c.invoiceid, c.itemid, c.source_rows, t.target_rows
FROM c JOIN t ON c.invoiceid = t.invoiceid AND c.itemid = t.itemid
