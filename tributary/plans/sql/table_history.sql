-- Committed writes of the change log with the rows each added.
SELECT s.snapshot_id, s.made_current_at, s.operation, COALESCE(c.n, 0) AS rows_added
FROM log_snapshots s LEFT JOIN (SELECT snapshot_id, COUNT(*) AS n FROM order_log GROUP BY snapshot_id) c
  ON c.snapshot_id = s.snapshot_id
