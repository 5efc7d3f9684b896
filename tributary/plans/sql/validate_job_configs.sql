-- Problems of every configured job.
WITH n AS (SELECT job_name, COUNT(*) AS copies FROM job_configs GROUP BY job_name),
k AS (SELECT DISTINCT schema_name FROM schema_fields)
SELECT c.job_name, p.problems, len(p.problems) = 0 AS valid
FROM job_configs c
JOIN n ON n.job_name = c.job_name
LEFT JOIN k ON k.schema_name = c.schema_name,
LATERAL (SELECT list_sort(list_filter([
    CASE WHEN lower(c.source_type) NOT IN ('csv', 'parquet', 'iceberg') THEN 'bad_source_type' END,
    CASE WHEN c.source_mode IS NOT NULL AND c.source_mode NOT IN ('inc', 'full') THEN 'bad_source_mode' END,
    CASE WHEN (lower(c.source_type) IN ('csv', 'parquet') AND (c.source_path IS NULL OR trim(c.source_path) = ''))
           OR (lower(c.source_type) = 'iceberg' AND (c.source_table IS NULL OR trim(c.source_table) = ''))
         THEN 'missing_source' END,
    CASE WHEN c.sink_mode IS NOT NULL AND c.sink_mode NOT IN ('append', 'overwrite', 'merge') THEN 'bad_sink_mode' END,
    CASE WHEN c.table_type IS NOT NULL AND c.table_type NOT IN ('COW', 'MOR') THEN 'bad_table_type' END,
    CASE WHEN c.sink_mode = 'merge' AND (c.merge_keys IS NULL OR len(c.merge_keys) = 0) THEN 'missing_merge_keys' END,
    CASE WHEN c.compression IS NOT NULL AND c.compression NOT IN ('zstd', 'snappy', 'gzip', 'lz4', 'none')
         THEN 'bad_compression' END,
    CASE WHEN c.commit_checkpoint AND (c.checkpoint_path IS NULL OR NOT contains(c.checkpoint_path, '/'))
         THEN 'bad_checkpoint_path' END,
    CASE WHEN c.partition_column = '' THEN 'empty_partition_column' END,
    CASE WHEN c.target_table IS NULL THEN 'missing_target' END,
    CASE WHEN k.schema_name IS NULL THEN 'unknown_schema' END,
    CASE WHEN n.copies > 1 THEN 'duplicate_job_name' END], lambda x: x IS NOT NULL)) AS problems) p
