-- Change rows per landed file version.
SELECT f.path, f.modification_time, COUNT(c.landing_file) AS rows
FROM landing_files f LEFT JOIN order_changes c ON c.landing_file = f.path AND c.file_modified = f.modification_time
GROUP BY f.path, f.modification_time
