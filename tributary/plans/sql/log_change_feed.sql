-- Changes of every committed snapshot, each line before and after.
WITH images AS (
  SELECT * FROM (
    SELECT l.*, s.made_current_at, ROW_NUMBER() OVER (
             PARTITION BY l.snapshot_id, l.invoiceid, l.itemid
             ORDER BY l.category DESC NULLS LAST, l.price DESC NULLS LAST, l.quantity DESC NULLS LAST, l.orderdate DESC NULLS LAST,
                      l.destinationstate DESC NULLS LAST, l.shippingtype DESC NULLS LAST, l.referral DESC NULLS LAST, l.deleted DESC) AS rn
    FROM order_log l JOIN log_snapshots s ON l.snapshot_id = s.snapshot_id) x
  WHERE rn = 1),
paired AS (
  SELECT *, COALESCE(LAG(NOT deleted) OVER w, FALSE) AS was,
         LAG(category) OVER w AS old_category, LAG(price) OVER w AS old_price, LAG(quantity) OVER w AS old_quantity, LAG(orderdate) OVER w AS old_orderdate,
         LAG(destinationstate) OVER w AS old_destinationstate, LAG(shippingtype) OVER w AS old_shippingtype, LAG(referral) OVER w AS old_referral
  FROM images WINDOW w AS (PARTITION BY invoiceid, itemid ORDER BY made_current_at, snapshot_id))
SELECT snapshot_id, made_current_at, invoiceid, itemid,
       CASE WHEN NOT was THEN 'insert' WHEN deleted THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN was THEN old_category END AS old_category, CASE WHEN was THEN old_price END AS old_price, CASE WHEN was THEN old_quantity END AS old_quantity,
       CASE WHEN was THEN old_orderdate END AS old_orderdate, CASE WHEN was THEN old_destinationstate END AS old_destinationstate, CASE WHEN was THEN old_shippingtype END AS old_shippingtype, CASE WHEN was THEN old_referral END AS old_referral,
       CASE WHEN NOT deleted THEN category END AS new_category, CASE WHEN NOT deleted THEN price END AS new_price, CASE WHEN NOT deleted THEN quantity END AS new_quantity,
       CASE WHEN NOT deleted THEN orderdate END AS new_orderdate, CASE WHEN NOT deleted THEN destinationstate END AS new_destinationstate, CASE WHEN NOT deleted THEN shippingtype END AS new_shippingtype, CASE WHEN NOT deleted THEN referral END AS new_referral
FROM paired
WHERE (was AND deleted) OR (NOT was AND NOT deleted)
   OR (was AND NOT deleted AND (category IS DISTINCT FROM old_category OR price IS DISTINCT FROM old_price OR quantity IS DISTINCT FROM old_quantity OR orderdate IS DISTINCT FROM old_orderdate OR destinationstate IS DISTINCT FROM old_destinationstate OR shippingtype IS DISTINCT FROM old_shippingtype OR referral IS DISTINCT FROM old_referral))
