"""Reshape a batch before writing: user SQL, projection, declared types, required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.schema import BUSINESS_COLUMNS, CHANGE_TIME_COLUMN, PARTITION_COLUMN

TRANSFORM_VIEW = "temp_view"

# Largest finite 32-bit float; a double beyond it cannot be stored as float.
FLOAT_MAX = 3.4028234663852886e38


def sql_transform(spark: SparkSession, df: DataFrame, query: str | None, view: str = TRANSFORM_VIEW) -> DataFrame:
    """Run a user query over the batch, seen as the temporary view ``view``.

    An empty or missing query is the identity. The query is analysed while the
    view exists, so the result stays valid after the view is dropped.
    """
    if query is None or not query.strip():
        return df
    df.createOrReplaceTempView(view)
    try:
        result = spark.sql(query)
        # Analyse now, while the view is registered.
        result.schema
    finally:
        spark.catalog.dropTempView(view)
    return result


def project_columns(df: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Keep ``columns`` in that order, values and types unchanged."""
    return df.select(*columns)


def strict_cast(column: Column, data_type: T.DataType, name: str) -> Column:
    """Cast that raises instead of turning an unrepresentable value into null."""
    cast = column.try_cast(data_type)
    failed = column.isNotNull() & cast.isNull()
    if isinstance(data_type, T.FloatType):
        failed = failed | (F.abs(column.try_cast("double")) > F.lit(FLOAT_MAX)) & ~F.isnan(
            column.try_cast("double")) & (F.abs(column.try_cast("double")) != F.lit(float("inf")))
    message = F.concat(F.lit(f"cannot store value of column {name} as {data_type.simpleString()}: "),
                       column.cast("string"))
    return F.when(failed, F.raise_error(message).cast(data_type)).otherwise(cast)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give rows exactly the declared columns, in declared order and types.

    Columns missing from the batch become nulls of the declared type; columns
    not declared are dropped. Doubles are rounded to the nearest float where
    the schema says float. A value that cannot be represented raises.
    """
    present = set(df.columns)
    out = []
    for f in schema.fields:
        if f.name in present:
            src_type = df.schema[f.name].dataType
            if src_type == f.dataType:
                out.append(F.col(f.name))
            else:
                out.append(strict_cast(F.col(f.name), f.dataType, f.name).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def enforce_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail the job on the first row where a required column is null.

    The check runs inside the write's own tasks, so a bad batch writes nothing
    that a commit would publish.
    """
    checked = []
    for c in df.columns:
        if c in columns:
            msg = F.lit(f"required column {c} is null")
            checked.append(F.coalesce(F.col(c), F.raise_error(msg).cast(df.schema[c].dataType)).alias(c))
        else:
            checked.append(F.col(c))
    return df.select(*checked)


def check_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per required column with the number of rows where it is null; one scan."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_rows bigint")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows where it is null, and rows where a string value is empty or only white space."""
    aggs = []
    names = []
    for i, f in enumerate(df.schema.fields):
        names.append(f.name)
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name).rlike(r"^\s*$")).alias(f"_b{i}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"_b{i}"))
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{n}', _n{i}, _b{i}" for i, n in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (column_name, null_rows, blank_rows)")


def valid_iso_date(column: Column) -> Column:
    """True when text is a real calendar date written yyyy-MM-dd."""
    return column.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(column, "yyyy-MM-dd").isNotNull()


def quarantine_reasons(df: DataFrame, required: Sequence[str] = BUSINESS_COLUMNS,
                       partition_column: str = PARTITION_COLUMN, date_column: str = "orderdate",
                       time_column: str = CHANGE_TIME_COLUMN) -> Column:
    """Sorted distinct reason codes for a row breaking the target's declared rules."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in required]
    checks.append(F.when(F.col(partition_column) == F.lit(""), F.lit(f"empty_{partition_column}")))
    d = F.col(date_column)
    checks.append(F.when(d.isNotNull() & ~F.coalesce(valid_iso_date(d), F.lit(False)), F.lit(f"bad_{date_column}")))
    if time_column in df.columns:
        checks.append(F.when(F.col(time_column).isNull(), F.lit(f"null_{time_column}")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def split_quarantine(df: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (loadable rows, quarantined rows with a ``reasons`` column)."""
    tagged = df.withColumn("reasons", quarantine_reasons(df, **kwargs))
    bad = tagged.where(F.size("reasons") > 0)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return good, bad
