"""Declared Avro field types to Spark column types, as column expressions.

A target table is declared in Avro notation, one field per row with the
field's type as JSON text. The mapping runs inside Spark over that table, so
many schemas can be checked at once.

Supported: the primitive names ``string``, ``boolean``, ``int``, ``long``,
``float``, ``double`` and ``bytes``; ``timestamp-micros`` and ``date`` as a bare
name or as the ``logicalType`` of an object; a union of one branch, or of one
branch and ``null``. A bare name is required, an object or a union with
``null`` is nullable. Everything else (a misspelled name, arrays, maps,
records, decimals, wider unions) is rejected rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro type name -> Spark type name (simpleString).
PRIMITIVE_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "timestamp-micros": "timestamp",
    "date": "date",
}

# Avro logical types the loader can store -> Spark type name.
LOGICAL_TYPES = {
    "timestamp-micros": "timestamp",
    "date": "date",
}

SPARK_TYPES = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "binary": T.BinaryType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def _map_lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def _bare_name(text: Column) -> Column:
    return F.regexp_extract(text, r'^"([^"]*)"$', 1)


def _single(text: Column) -> tuple[Column, Column]:
    """(spark type, nullable) of one non-union type given as JSON text; type null when rejected."""
    t = F.trim(text)
    is_name = t.startswith('"')
    is_object = t.startswith("{")
    name_type = _map_lookup(PRIMITIVE_TYPES)[_bare_name(t)]
    logical = F.get_json_object(t, "$.logicalType")
    object_type = _map_lookup(LOGICAL_TYPES)[logical]
    spark_type = F.when(is_name, name_type).when(is_object, object_type)
    nullable = F.when(is_name, F.lit(False)).when(is_object, F.lit(True))
    return spark_type, nullable


def avro_to_spark(avro_type: Column) -> tuple[Column, Column]:
    """(spark type name, nullable) for a declared Avro type; both null when rejected."""
    t = F.trim(avro_type)
    branches = F.from_json(t, "array<string>")
    non_null = F.filter(branches, lambda b: F.trim(b) != F.lit("null"))
    has_null = F.size(non_null) < F.size(branches)
    branch = F.when(F.size(non_null) == 1, non_null[0])
    # Elements of a parsed union come back unquoted; quote plain names again.
    branch_text = F.when(F.trim(branch).startswith("{"), branch).otherwise(F.concat(F.lit('"'), branch, F.lit('"')))
    u_type, u_nullable = _single(branch_text)
    union_ok = t.startswith("[") & (F.size(non_null) == 1) & u_type.isNotNull() & (
        (F.size(branches) == 1) | (has_null & (F.size(branches) == 2)))
    s_type, s_nullable = _single(t)
    spark_type = F.when(t.startswith("["), F.when(union_ok, u_type)).otherwise(s_type)
    nullable = F.when(t.startswith("["), F.when(union_ok, has_null)).otherwise(
        F.when(s_type.isNotNull(), s_nullable))
    return spark_type, nullable


def declared_types(fields) -> object:
    """Add ``spark_type``, ``nullable`` and ``rejected`` to a table of declared fields."""
    spark_type, nullable = avro_to_spark(F.col("avro_type"))
    return fields.select(
        "schema_name", "position", "field_name",
        spark_type.alias("spark_type"), nullable.alias("nullable"),
        spark_type.isNull().alias("rejected"),
    )


def struct_from_declared(rows) -> T.StructType:
    """Build a StructType from collected (field_name, spark_type, nullable) rows in position order."""
    fields = []
    for r in rows:
        if r["spark_type"] is None:
            raise ValueError(f"field {r['field_name']} has a type the loader cannot store")
        fields.append(T.StructField(r["field_name"], SPARK_TYPES[r["spark_type"]], bool(r["nullable"])))
    return T.StructType(fields)
