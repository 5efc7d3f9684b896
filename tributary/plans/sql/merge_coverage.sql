-- What one upsert of the deduplicated feed does to the target.
WITH ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes),
winners AS (SELECT * FROM ranked WHERE rn = 1),
j AS (SELECT t.invoiceid AS tk, w.invoiceid AS wk, t.destinationstate AS tds, w.destinationstate AS wds, w.op
      FROM silver_orders t FULL JOIN winners w ON t.invoiceid = w.invoiceid AND t.itemid = w.itemid)
SELECT COUNT(*) AS result_rows,
       COUNT(*) FILTER (WHERE tk IS NOT NULL AND wk IS NOT NULL) AS updated,
       COUNT(*) FILTER (WHERE tk IS NULL) AS inserted,
       COUNT(*) FILTER (WHERE wk IS NULL) AS untouched,
       COUNT(*) FILTER (WHERE tk IS NOT NULL AND wk IS NOT NULL AND tds IS DISTINCT FROM wds) AS partition_moves,
       COUNT(*) FILTER (WHERE tk IS NOT NULL AND wk IS NOT NULL AND op = 'D') AS matched_delete_flags
FROM j
