"""Files laid out so that filters on either of two columns read few of them."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import new_work_dir


def write_clustered(rows: DataFrame, path: str, first: str, second: str, files: int = 64) -> None:
    """Write ``rows`` to ``files`` Parquet files of about equal size, each with a narrow range of both columns.

    The rows are cut into slabs along ``first`` and every slab along
    ``second``, each time at quantiles that Spark samples, so the files stay
    even where the columns depend on each other. About the square root of the
    number of files holds any one value. Parquet records each file's ranges,
    by which readers skip files.
    """
    slabs = os.path.join(new_work_dir(rows.sparkSession, "slabs"), "rows")
    cut = rows.repartitionByRange(max(1, round(math.sqrt(files))), first).withColumn("_slab", F.spark_partition_id())
    cut.write.parquet(slabs)  # fixed, as the next cut reads them twice
    (rows.sparkSession.read.schema(cut.schema).parquet(slabs)
     .repartitionByRange(files, "_slab", second, first).drop("_slab").write.parquet(path))


def with_file_number(rows: DataFrame, name: str = "file_no") -> DataFrame:
    """Rows read from a folder of files, with the number of the file that holds each."""
    return rows.withColumn(name, F.regexp_extract(F.col("_metadata.file_name"), r"part-([0-9]+)", 1).cast("int"))
