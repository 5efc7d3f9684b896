-- One live row per key, stamped with the committed snapshot it came from.
SELECT snapshot_id, invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral FROM (
  SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.invoiceid, l.itemid ORDER BY s.made_current_at DESC, s.snapshot_id DESC,
         l.deleted DESC, l.category DESC NULLS LAST, l.price DESC NULLS LAST, l.quantity DESC NULLS LAST,
         l.orderdate DESC NULLS LAST, l.destinationstate DESC NULLS LAST, l.shippingtype DESC NULLS LAST,
         l.referral DESC NULLS LAST) AS rn
  FROM order_log l JOIN log_snapshots s ON l.snapshot_id = s.snapshot_id) x
WHERE rn = 1 AND NOT deleted
