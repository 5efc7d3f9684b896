-- Present source file versions not recorded for the CSV job.
WITH latest AS (SELECT path, modification_time, length FROM (
                  SELECT *, ROW_NUMBER() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn
                  FROM landing_files) x WHERE rn = 1),
src AS (SELECT * FROM latest WHERE starts_with(path, '/landing/orders/raw/') AND ends_with(path, '.csv')
             AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
             AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.'))
SELECT s.path, s.modification_time, s.length FROM src s
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.job_name = 'orders_raw_to_silver' AND l.path = s.path
                  AND l.modification_time = s.modification_time AND l.length = s.length)
