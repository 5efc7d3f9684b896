-- The change log without rows that no state from the retained moment on needs.
WITH base AS (SELECT made_current_at, snapshot_id FROM log_snapshots
              WHERE made_current_at <= TIMESTAMP '2024-07-01 00:00:00'
              ORDER BY made_current_at DESC, snapshot_id DESC LIMIT 1),
placed AS (SELECT s.snapshot_id, s.made_current_at, base.snapshot_id AS base_id,
                  base.snapshot_id IS NULL OR s.made_current_at > base.made_current_at
                    OR (s.made_current_at = base.made_current_at AND s.snapshot_id > base.snapshot_id) AS later
           FROM log_snapshots s LEFT JOIN base ON TRUE),
held AS (
  SELECT * FROM (
    SELECT l.*, p.base_id, ROW_NUMBER() OVER (PARTITION BY l.invoiceid, l.itemid
             ORDER BY p.made_current_at DESC, p.snapshot_id DESC,
                      l.category DESC NULLS LAST, l.price DESC NULLS LAST, l.quantity DESC NULLS LAST, l.orderdate DESC NULLS LAST, l.destinationstate DESC NULLS LAST, l.shippingtype DESC NULLS LAST, l.referral DESC NULLS LAST, l.deleted DESC) AS rn
    FROM order_log l JOIN placed p ON l.snapshot_id = p.snapshot_id WHERE NOT p.later) x
  WHERE rn = 1 AND NOT deleted)
SELECT snapshot_id, invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral, deleted
FROM order_log WHERE snapshot_id IN (SELECT snapshot_id FROM placed WHERE later)
UNION ALL
SELECT base_id, invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral, deleted FROM held
