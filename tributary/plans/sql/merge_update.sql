-- Matched target rows with the seven non-key columns taken from the winner.
WITH ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes),
winners AS (SELECT * FROM ranked WHERE rn = 1)
SELECT t.invoiceid, t.itemid, w.category, CAST(w.price AS FLOAT) AS price, w.quantity, w.orderdate,
       w.destinationstate, w.shippingtype, w.referral
FROM silver_orders t JOIN winners w ON t.invoiceid = w.invoiceid AND t.itemid = w.itemid
