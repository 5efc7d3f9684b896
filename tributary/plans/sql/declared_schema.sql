-- Declared Avro field types mapped to table column types.
WITH f AS (SELECT schema_name, position, field_name, trim(avro_type) AS t FROM schema_fields),
m AS (SELECT * FROM (VALUES ('string', 'string'), ('boolean', 'boolean'), ('int', 'int'), ('long', 'bigint'),
                            ('float', 'float'), ('double', 'double'), ('bytes', 'binary'),
                            ('timestamp-micros', 'timestamp'), ('date', 'date')) v(avro, spark)),
lg AS (SELECT * FROM (VALUES ('timestamp-micros', 'timestamp'), ('date', 'date')) v(avro, spark)),
u AS (SELECT f.*, CASE WHEN starts_with(t, '[') THEN CAST(CASE WHEN starts_with(t, '[') THEN t ELSE '[]' END AS JSON)::VARCHAR[] END AS branches FROM f),
b AS (SELECT u.*, list_filter(branches, lambda x: trim(x) <> 'null' AND trim(x) <> '"null"') AS nn FROM u),
one AS (SELECT b.*,
          CASE WHEN starts_with(t, '[') THEN (CASE WHEN len(nn) = 1 THEN trim(nn[1]) END) ELSE t END AS single,
          CASE WHEN starts_with(t, '[') THEN len(nn) = 1 AND (len(branches) = 1 OR len(branches) = 2) ELSE TRUE END AS shape_ok
        FROM b),
typed AS (SELECT one.*,
          CASE WHEN single IS NULL OR NOT shape_ok THEN NULL
               WHEN starts_with(single, '{') THEN (SELECT spark FROM lg WHERE lg.avro = json_extract_string(CASE WHEN starts_with(single, '{') THEN single ELSE '{}' END, '$.logicalType'))
               ELSE (SELECT spark FROM m WHERE m.avro = trim(single, '"')) END AS spark_type,
          CASE WHEN starts_with(t, '[') THEN len(branches) = 2
               WHEN starts_with(single, '{') THEN TRUE ELSE FALSE END AS nullable0
        FROM one)
SELECT schema_name, position, field_name, spark_type, CASE WHEN spark_type IS NOT NULL THEN nullable0 END AS nullable,
       spark_type IS NULL AS rejected
FROM typed
