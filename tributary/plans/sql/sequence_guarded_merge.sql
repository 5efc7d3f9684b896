-- Later batch merged only where its change time is newer than the stored one.
WITH r1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes WHERE file_modified < TIMESTAMP '2024-07-01 00:00:00'),
r2 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes WHERE NOT (file_modified < TIMESTAMP '2024-07-01 00:00:00')),
b1 AS (SELECT * FROM r1 WHERE rn = 1),
b2 AS (SELECT * FROM r2 WHERE rn = 1)
SELECT b1.invoiceid, b1.itemid, b1.category, CAST(b1.price AS FLOAT) AS price, b1.quantity, b1.orderdate,
       b1.destinationstate, b1.shippingtype, b1.referral, b1.replicadmstimestamp
FROM b1 LEFT JOIN b2 ON b1.invoiceid = b2.invoiceid AND b1.itemid = b2.itemid
WHERE b2.invoiceid IS NULL
   OR NOT (b2.replicadmstimestamp IS NOT NULL
           AND (b1.replicadmstimestamp IS NULL OR b2.replicadmstimestamp > b1.replicadmstimestamp))
UNION ALL
SELECT b2.invoiceid, b2.itemid, b2.category, CAST(b2.price AS FLOAT) AS price, b2.quantity, b2.orderdate,
       b2.destinationstate, b2.shippingtype, b2.referral, b2.replicadmstimestamp
FROM b2 LEFT JOIN b1 ON b1.invoiceid = b2.invoiceid AND b1.itemid = b2.itemid
WHERE b1.invoiceid IS NULL
   OR (b2.replicadmstimestamp IS NOT NULL
       AND (b1.replicadmstimestamp IS NULL OR b2.replicadmstimestamp > b1.replicadmstimestamp))
