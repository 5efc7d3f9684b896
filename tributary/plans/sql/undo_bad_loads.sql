-- What to append so that the log's state is as if the loads of June 2024 had never run.
WITH everything AS (
  SELECT * FROM (
    SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.invoiceid, l.itemid
             ORDER BY s.made_current_at DESC, s.snapshot_id DESC,
                      l.category DESC NULLS LAST, l.price DESC NULLS LAST, l.quantity DESC NULLS LAST, l.orderdate DESC NULLS LAST, l.destinationstate DESC NULLS LAST, l.shippingtype DESC NULLS LAST, l.referral DESC NULLS LAST, l.deleted DESC) AS rn
    FROM order_log l JOIN log_snapshots s ON l.snapshot_id = s.snapshot_id) x
  WHERE rn = 1 AND NOT deleted),
without_bad AS (
  SELECT * FROM (
    SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.invoiceid, l.itemid
             ORDER BY s.made_current_at DESC, s.snapshot_id DESC,
                      l.category DESC NULLS LAST, l.price DESC NULLS LAST, l.quantity DESC NULLS LAST, l.orderdate DESC NULLS LAST, l.destinationstate DESC NULLS LAST, l.shippingtype DESC NULLS LAST, l.referral DESC NULLS LAST, l.deleted DESC) AS rn
    FROM order_log l JOIN log_snapshots s ON l.snapshot_id = s.snapshot_id AND NOT (s.made_current_at >= TIMESTAMP '2024-06-01' AND s.made_current_at < TIMESTAMP '2024-07-01')) x
  WHERE rn = 1 AND NOT deleted)
SELECT COALESCE(w.invoiceid, e.invoiceid) AS invoiceid, COALESCE(w.itemid, e.itemid) AS itemid,
       w.category, w.price, w.quantity, w.orderdate, w.destinationstate, w.shippingtype, w.referral, w.invoiceid IS NULL AS deleted
FROM everything e FULL JOIN without_bad w ON e.invoiceid = w.invoiceid AND e.itemid = w.itemid
WHERE e.invoiceid IS NULL OR w.invoiceid IS NULL
   OR (e.category, e.price, e.quantity, e.orderdate, e.destinationstate, e.shippingtype, e.referral)
      IS DISTINCT FROM (w.category, w.price, w.quantity, w.orderdate, w.destinationstate, w.shippingtype, w.referral)
