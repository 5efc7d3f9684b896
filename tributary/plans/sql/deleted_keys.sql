-- Keys whose newest change is a delete record.
WITH ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes),
winners AS (SELECT * FROM ranked WHERE rn = 1),
t AS (SELECT invoiceid, itemid, COUNT(*) AS n FROM silver_orders GROUP BY invoiceid, itemid)
SELECT w.invoiceid, w.itemid, w.replicadmstimestamp AS deleted_at, COALESCE(t.n, 0) AS target_rows
FROM winners w LEFT JOIN t ON t.invoiceid = w.invoiceid AND t.itemid = w.itemid
WHERE w.op = 'D'
