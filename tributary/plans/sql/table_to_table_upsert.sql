-- The downstream table after merging the log's appends since the saved snapshot.
WITH saved AS (SELECT made_current_at, snapshot_id FROM log_snapshots
               WHERE made_current_at <= TIMESTAMP '2024-09-13 00:00:00'
               ORDER BY made_current_at DESC, snapshot_id DESC LIMIT 1),
fresh AS (SELECT s.* FROM log_snapshots s LEFT JOIN saved ON TRUE
          WHERE s.operation = 'append' AND (saved.snapshot_id IS NULL OR s.made_current_at > saved.made_current_at
             OR (s.made_current_at = saved.made_current_at AND s.snapshot_id > saved.snapshot_id))),
winners AS (
  SELECT * FROM (
    SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.invoiceid, l.itemid
             ORDER BY f.made_current_at DESC, f.snapshot_id DESC,
                      l.category DESC NULLS LAST, l.price DESC NULLS LAST, l.quantity DESC NULLS LAST, l.orderdate DESC NULLS LAST, l.destinationstate DESC NULLS LAST, l.shippingtype DESC NULLS LAST, l.referral DESC NULLS LAST, l.deleted DESC) AS rn
    FROM order_log l JOIN fresh f ON l.snapshot_id = f.snapshot_id) x
  WHERE rn = 1)
SELECT t.* FROM silver_orders t
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.invoiceid = t.invoiceid AND w.itemid = t.itemid)
UNION ALL
SELECT w.invoiceid, w.itemid, w.category, w.price, w.quantity, w.orderdate, w.destinationstate, w.shippingtype, w.referral
FROM winners w LEFT JOIN silver_orders t ON w.invoiceid = t.invoiceid AND w.itemid = t.itemid
WHERE NOT w.deleted
