-- Paths listed with more than one version.
SELECT path, COUNT(*) AS versions, MIN(modification_time) AS first_modified, MAX(modification_time) AS last_modified,
       arg_min(length, modification_time) AS first_length, arg_max(length, modification_time) AS last_length
FROM landing_files GROUP BY path HAVING COUNT(*) > 1
