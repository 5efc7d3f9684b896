"""Landed files: listings and readers.

The landing zone is a folder tree of change files. ``file_inventory`` lists it
level by level: the folders of a level are a table, every task asks the file
system for one of them after the other, and the folders found become the next
level, spread over the tasks anew. So neither one task nor the driver holds the
list of all files, and no file is opened. ``list_data_files`` keeps those that a
reader would read.

Readers attach the file each row came from (``landing_file``, ``file_modified``)
from the scan's ``_metadata`` column, so tie-breaks and audits need no second
pass over the files.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.landing import is_source_file
from tributary.session import new_work_dir

LISTING_TASKS = 1  # per core

# Reader options for the feed's CSV files: tab-separated, a header line that
# must name the declared columns, no quoting, empty fields as null, and a
# malformed value fails the read instead of turning into null.
FEED_CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "enforceSchema": "false",
    "quote": "",
    "mode": "FAILFAST",
}


def as_folder(path: str) -> str:
    return path if path.endswith("/") else path + "/"


def list_data_files(spark: SparkSession, folder: str, suffix: str | None = None) -> DataFrame:
    """File versions below ``folder`` (recursively) that a reader would read.

    Like the readers it skips empty files and names, also of folders, that
    start with ``_`` or ``.``. Times are cut to milliseconds, as readers give them.
    """
    root = qualified_folder(spark, folder)
    if not _exists(spark, folder):
        raise FileNotFoundError(f"PATH_NOT_FOUND: {root}")
    below = F.col("path").substr(F.lit(len(root)), F.length("path"))
    hidden = below.rlike(r"/(_[^=/]*(/|$)|\.)")
    return file_inventory(spark, folder).where(
        (F.col("length") > 0) & ~hidden & is_source_file(F.col("path"), root, suffix)).withColumn(
        "modification_time", F.date_trunc("millisecond", "modification_time").cast("timestamp_ntz"))


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def qualified_folder(spark: SparkSession, folder: str) -> str:
    """The folder as the file index writes paths (with its file-system scheme)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return as_folder(fs.makeQualified(path).toString())


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``, recursively, with modification time and size.

    Hidden files, ``_SUCCESS`` markers and empty files are included; a folder
    that does not exist has none. Each level's entries are written to the
    working folder, so a listing is not repeated when its result is read again.
    """
    work = new_work_dir(spark, "listing")
    schema = "path string, is_folder boolean, mtime_us long, length long"
    level = spark.createDataFrame([(qualified_folder(spark, folder).rstrip("/"),)] if _exists(spark, folder) else [], "path string")
    paths = []
    while not paths or not level.isEmpty():
        tasks = min(max(1, level.count()), LISTING_TASKS * spark.sparkContext.defaultParallelism)
        paths.append(os.path.join(work, str(len(paths))))
        level.repartition(tasks).mapInPandas(_folder_lister(), schema).write.parquet(paths[-1])
        level = spark.read.schema(schema).parquet(paths[-1]).where("is_folder").select("path")
    return spark.read.schema(schema).parquet(*paths).where("NOT is_folder").select(
        "path",
        F.timestamp_micros("mtime_us").cast("timestamp_ntz").alias("modification_time"),
        "length",
    )


def folder_totals(files: DataFrame, folder: str) -> DataFrame:
    """Files, bytes and newest time below ``folder`` and each folder in it, at any depth.

    Every file counts for all folders above it; tasks add up their own files
    before anything is exchanged, so a large folder is no larger task.
    """
    root = folder.rstrip("/")
    parts = F.split(F.col("path").substr(F.lit(len(root) + 2), F.length("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda depth: F.array_join(F.concat(F.array(F.lit(root)), F.slice(parts, 1, depth)), "/"))
    return files.select(F.explode(above).alias("folder"), "length", "modification_time").groupBy("folder").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"), F.max("modification_time").alias("newest"))


def _folder_lister():
    """A task function listing single folders with pyarrow's file systems.

    Built as a closure so that it is shipped to the Python workers by value and
    needs nothing but pandas and pyarrow there.
    """
    rows_at_once = 10_000

    def list_folders(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        for pdf in batches:
            for folder in pdf["path"]:
                scheme, _, rest = folder.partition(":")
                if scheme == "file":
                    location = "file:///" + rest.lstrip("/")
                elif scheme in ("s3a", "s3n"):
                    location = "s3:" + rest
                else:
                    location = folder
                filesystem, base = pafs.FileSystem.from_uri(location)
                entries = filesystem.get_file_info(pafs.FileSelector(base))
                for start in range(0, len(entries), rows_at_once):
                    yield pd.DataFrame(
                        [(f"file:{e.path}" if scheme == "file" else f"{scheme}://{e.path}",
                          e.type == pafs.FileType.Directory, (e.mtime_ns or 0) // 1000, e.size or 0)
                         for e in entries[start:start + rows_at_once]],
                        columns=["path", "is_folder", "mtime_us", "length"])

    return list_folders


def _with_file_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("landing_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
    )


def literal_path(path: str) -> str:
    """A path for Spark's readers, which take some characters of file names for patterns."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def read_csv(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None,
             options: dict | None = None, with_files: bool = True) -> DataFrame:
    """Read CSV files with the given options; ``schema`` None lets the reader infer types.

    With a declared schema, columns are matched by position and the header
    must name them (``enforceSchema=false``), so a file with reordered or
    renamed columns raises instead of shifting values into wrong columns.
    """
    opts = {**FEED_CSV_OPTIONS, **(options or {})}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv([literal_path(p) for p in paths])
    return _with_file_columns(df) if with_files else df


def read_parquet(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None,
                 with_files: bool = True) -> DataFrame:
    """Read Parquet files with their own schema (or the given one)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*map(literal_path, paths))
    return _with_file_columns(df) if with_files else df


def read_folder(spark: SparkSession, folder: str, fmt: str, schema: T.StructType | None = None,
                options: dict | None = None, suffix: str | None = None) -> DataFrame:
    """Read every data file below ``folder`` recursively (full mode)."""
    if fmt == "csv":
        opts = {**FEED_CSV_OPTIONS, **(options or {}), "recursiveFileLookup": "true"}
        if suffix:
            opts["pathGlobFilter"] = f"*{suffix}"
        reader = spark.read.options(**opts)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
        return _with_file_columns(reader.csv(folder))
    if fmt == "parquet":
        reader = spark.read.option("recursiveFileLookup", "true")
        if suffix:
            reader = reader.option("pathGlobFilter", f"*{suffix}")
        if schema is not None:
            reader = reader.schema(schema)
        return _with_file_columns(reader.parquet(folder))
    raise ValueError(f"unsupported file format {fmt!r}")
