-- Keys added, removed or changed between 2024-07-01 and the latest snapshot.
WITH s1 AS (SELECT invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral FROM (
  SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.invoiceid, l.itemid ORDER BY s.made_current_at DESC, s.snapshot_id DESC,
         l.deleted DESC, l.category DESC NULLS LAST, l.price DESC NULLS LAST, l.quantity DESC NULLS LAST,
         l.orderdate DESC NULLS LAST, l.destinationstate DESC NULLS LAST, l.shippingtype DESC NULLS LAST,
         l.referral DESC NULLS LAST) AS rn
  FROM order_log l JOIN log_snapshots s ON l.snapshot_id = s.snapshot_id WHERE s.made_current_at <= TIMESTAMP '2024-07-01 00:00:00') x
WHERE rn = 1 AND NOT deleted),
s2 AS (SELECT invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral FROM (
  SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.invoiceid, l.itemid ORDER BY s.made_current_at DESC, s.snapshot_id DESC,
         l.deleted DESC, l.category DESC NULLS LAST, l.price DESC NULLS LAST, l.quantity DESC NULLS LAST,
         l.orderdate DESC NULLS LAST, l.destinationstate DESC NULLS LAST, l.shippingtype DESC NULLS LAST,
         l.referral DESC NULLS LAST) AS rn
  FROM order_log l JOIN log_snapshots s ON l.snapshot_id = s.snapshot_id ) x
WHERE rn = 1 AND NOT deleted),
j AS (SELECT COALESCE(s1.invoiceid, s2.invoiceid) AS invoiceid, COALESCE(s1.itemid, s2.itemid) AS itemid,
             CASE WHEN s1.invoiceid IS NULL THEN 'added' WHEN s2.invoiceid IS NULL THEN 'removed'
                  WHEN s1.category IS DISTINCT FROM s2.category OR s1.price IS DISTINCT FROM s2.price
                    OR s1.quantity IS DISTINCT FROM s2.quantity OR s1.orderdate IS DISTINCT FROM s2.orderdate
                    OR s1.destinationstate IS DISTINCT FROM s2.destinationstate
                    OR s1.shippingtype IS DISTINCT FROM s2.shippingtype OR s1.referral IS DISTINCT FROM s2.referral
                  THEN 'changed' END AS change_type
      FROM s1 FULL JOIN s2 ON s1.invoiceid = s2.invoiceid AND s1.itemid = s2.itemid)
SELECT * FROM j WHERE change_type IS NOT NULL
