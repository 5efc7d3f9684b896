-- Keys in the target, in the deduplicated feed, or both.
WITH ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes),
winners AS (SELECT * FROM ranked WHERE rn = 1),
tk AS (SELECT invoiceid, itemid, COUNT(*) AS target_rows FROM silver_orders
       WHERE invoiceid IS NOT NULL AND itemid IS NOT NULL GROUP BY invoiceid, itemid)
SELECT COALESCE(tk.invoiceid, w.invoiceid) AS invoiceid, COALESCE(tk.itemid, w.itemid) AS itemid,
       COALESCE(tk.target_rows, 0) AS target_rows, w.invoiceid IS NOT NULL AS in_source
FROM tk FULL JOIN winners w ON tk.invoiceid = w.invoiceid AND tk.itemid = w.itemid
