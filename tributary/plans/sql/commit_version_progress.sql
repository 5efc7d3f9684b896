-- Progress of the table job: the latest snapshot by commit time, then id.
SELECT 'orders_log_to_gold' AS job_name, snapshot_id, made_current_at
FROM log_snapshots ORDER BY made_current_at DESC, snapshot_id DESC LIMIT 1
