-- Change-log rows of snapshots never committed.
SELECT snapshot_id, COUNT(*) AS rows,
       COUNT(DISTINCT CAST(invoiceid AS VARCHAR) || ':' || CAST(itemid AS VARCHAR)) AS keys
FROM order_log l
WHERE NOT EXISTS (SELECT 1 FROM log_snapshots s WHERE s.snapshot_id = l.snapshot_id)
GROUP BY snapshot_id
