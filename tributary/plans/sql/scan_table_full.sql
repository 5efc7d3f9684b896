-- Every committed change-log row, as a full table read sees them.
SELECT l.snapshot_id, l.invoiceid, l.itemid, l.category, l.price, l.quantity, l.orderdate, l.destinationstate,
       l.shippingtype, l.referral, l.deleted
FROM order_log l WHERE l.snapshot_id IN (SELECT snapshot_id FROM log_snapshots)
