-- Newest snapshot by commit time, then id.
SELECT snapshot_id, made_current_at FROM log_snapshots ORDER BY made_current_at DESC, snapshot_id DESC LIMIT 1
