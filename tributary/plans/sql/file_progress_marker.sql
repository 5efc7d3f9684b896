-- File progress per job from the ledger.
WITH d AS (SELECT job_name, COUNT(*) AS n FROM (SELECT DISTINCT * FROM load_ledger) x GROUP BY job_name),
a AS (SELECT job_name,
             COUNT(DISTINCT path || chr(1) || CAST(modification_time AS VARCHAR) || chr(1) || CAST(length AS VARCHAR)) AS files,
             COUNT(DISTINCT batch_id) AS batches, MAX(batch_id) AS last_batch_id, MAX(committed_at) AS last_committed_at,
             MAX(modification_time) AS newest_file_time, COUNT(*) AS n
      FROM load_ledger GROUP BY job_name)
SELECT a.job_name, a.files, a.batches, a.last_batch_id, a.last_committed_at, a.newest_file_time, a.n - d.n AS duplicate_rows
FROM a JOIN d ON a.job_name = d.job_name
