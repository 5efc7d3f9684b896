-- Change-log appends after the saved snapshot through the latest, as an incremental read sees them.
WITH lo AS (SELECT made_current_at, snapshot_id FROM log_snapshots
            WHERE made_current_at <= TIMESTAMP '2024-09-13 00:00:00'
            ORDER BY made_current_at DESC, snapshot_id DESC LIMIT 1),
hi AS (SELECT made_current_at, snapshot_id FROM log_snapshots ORDER BY made_current_at DESC, snapshot_id DESC LIMIT 1),
ok AS (SELECT s.snapshot_id FROM log_snapshots s, lo, hi
       WHERE s.operation = 'append'
         AND (s.made_current_at > lo.made_current_at OR (s.made_current_at = lo.made_current_at AND s.snapshot_id > lo.snapshot_id))
         AND (s.made_current_at < hi.made_current_at OR (s.made_current_at = hi.made_current_at AND s.snapshot_id <= hi.snapshot_id)))
SELECT l.snapshot_id, l.invoiceid, l.itemid, l.category, l.price, l.quantity, l.orderdate, l.destinationstate,
       l.shippingtype, l.referral, l.deleted
FROM order_log l WHERE l.snapshot_id IN (SELECT snapshot_id FROM ok)
