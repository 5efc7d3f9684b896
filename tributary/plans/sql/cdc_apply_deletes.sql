-- Upsert honouring delete records.
WITH ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes),
winners AS (SELECT * FROM ranked WHERE rn = 1)
SELECT t.invoiceid, t.itemid, t.category, t.price, t.quantity, t.orderdate, t.destinationstate, t.shippingtype, t.referral
FROM silver_orders t
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.invoiceid = t.invoiceid AND w.itemid = t.itemid)
UNION ALL
SELECT w.invoiceid, w.itemid, w.category, CAST(w.price AS FLOAT) AS price, w.quantity, w.orderdate, w.destinationstate, w.shippingtype, w.referral
FROM winners w JOIN silver_orders t ON t.invoiceid = w.invoiceid AND t.itemid = w.itemid
WHERE w.op <> 'D'
UNION ALL
SELECT w.invoiceid, w.itemid, w.category, CAST(w.price AS FLOAT) AS price, w.quantity, w.orderdate, w.destinationstate, w.shippingtype, w.referral
FROM winners w
WHERE w.op <> 'D'
  AND NOT EXISTS (SELECT 1 FROM silver_orders t WHERE t.invoiceid = w.invoiceid AND t.itemid = w.itemid)
