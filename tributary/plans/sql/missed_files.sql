-- Versions landed before the last commit yet never recorded.
WITH src AS (SELECT * FROM landing_files WHERE starts_with(path, '/landing/orders/raw/') AND ends_with(path, '.csv')
             AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
             AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')),
m AS (SELECT MAX(committed_at) AS m FROM load_ledger WHERE job_name = 'orders_raw_to_silver')
SELECT s.path, s.modification_time, s.length FROM src s
WHERE s.modification_time < (SELECT m FROM m)
  AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.job_name = 'orders_raw_to_silver' AND l.path = s.path
                  AND l.modification_time = s.modification_time AND l.length = s.length)
