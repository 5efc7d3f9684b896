-- Partitions a copy-on-write upsert must rewrite, with their sizes.
WITH ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes),
winners AS (SELECT * FROM ranked WHERE rn = 1),
vals AS (SELECT destinationstate FROM winners
         UNION
         SELECT t.destinationstate FROM silver_orders t
         WHERE EXISTS (SELECT 1 FROM winners w WHERE w.invoiceid = t.invoiceid AND w.itemid = t.itemid)),
b AS (SELECT destinationstate, COUNT(*) AS n FROM silver_orders GROUP BY destinationstate),
a AS (SELECT destinationstate, COUNT(*) AS n FROM winners GROUP BY destinationstate)
SELECT v.destinationstate, COALESCE(b.n, 0) AS rows_before, COALESCE(a.n, 0) AS winners_in
FROM vals v
LEFT JOIN b ON v.destinationstate IS NOT DISTINCT FROM b.destinationstate
LEFT JOIN a ON v.destinationstate IS NOT DISTINCT FROM a.destinationstate
