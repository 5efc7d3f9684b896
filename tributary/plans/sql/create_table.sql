-- Columns of the created table in table order: declared order, partition column last.
WITH f AS (SELECT DISTINCT position, field_name, trim(avro_type) AS t FROM schema_fields WHERE schema_name = 'silver_orders'),
m AS (SELECT * FROM (VALUES ('"int"', 'int'), ('"long"', 'bigint'), ('"float"', 'float'), ('"double"', 'double'),
                            ('"string"', 'string'), ('"boolean"', 'boolean')) v(avro, spark))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY f.field_name = 'destinationstate', f.position) AS INTEGER) AS position,
       f.field_name AS column_name, m.spark AS data_type, f.field_name = 'destinationstate' AS is_partition
FROM f JOIN m ON m.avro = f.t
