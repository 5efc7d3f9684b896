"""The landing zone and the ledger of file progress, as tables.

A file version is identified by ``(path, modification_time, length)``. The
ledger records exactly the versions a run read, so a file that lands while a
run is in progress, or a file rewritten in place, is pending until a run
actually reads that version. Listings and the ledger are joined on the full
identity; no clock-based marker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_COLUMNS = ["path", "modification_time", "length"]


def last_segment(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_source_file(path: Column, folder: str, suffix: str | None) -> Column:
    """Below ``folder`` (as a directory, so ``raw/`` never matches ``raw2/``), ending
    ``suffix``, and not hidden: the file name starts with neither ``_`` nor ``.``."""
    prefix = folder if folder.endswith("/") else folder + "/"
    name = last_segment(path)
    cond = path.startswith(prefix) & ~name.startswith("_") & ~name.startswith(".")
    if suffix:
        cond = cond & path.endswith(suffix)
    return cond


def latest_versions(files: DataFrame) -> DataFrame:
    """Each listed path at its newest modification time (copies of a version collapse)."""
    newest = files.groupBy("path").agg(F.max(F.struct("modification_time", "length")).alias("_v"))
    return newest.select("path", F.col("_v.modification_time").alias("modification_time"),
                         F.col("_v.length").alias("length"))


def source_versions(files: DataFrame, folder: str, suffix: str | None = ".csv") -> DataFrame:
    """File versions that belong to the source folder."""
    return files.where(is_source_file(F.col("path"), folder, suffix))


def pending_files(present: DataFrame, ledger: DataFrame, job_name: str) -> DataFrame:
    """Present file versions with no ledger row of ``job_name`` for the same identity."""
    done = ledger.where(F.col("job_name") == F.lit(job_name)).select(*VERSION_COLUMNS)
    return present.select(*VERSION_COLUMNS).join(done, VERSION_COLUMNS, "left_anti")


def with_folder_day(files: DataFrame, folder: str) -> DataFrame:
    """Add ``folder_day``, the date that the yyyy/mm/dd folders directly below ``folder`` give (null if none)."""
    below = F.col("path").substr(F.lit(len(folder) + 1), F.length("path"))
    digits = F.regexp_extract(below, "^([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return files.withColumn("folder_day", F.try_to_date(digits, "yyyy/MM/dd"))


def missed_by_clock(files: DataFrame, ledger: DataFrame, job_name: str) -> DataFrame:
    """Versions that a clock-based marker would skip forever.

    A marker set to the time of the job's last commit skips every file
    modified before it. These are the versions modified before that time that
    the job never recorded.
    """
    job = ledger.where(F.col("job_name") == F.lit(job_name))
    marker = job.select(F.max("committed_at")).scalar()
    before = files.where(F.col("modification_time") < marker).select(*VERSION_COLUMNS)
    return before.join(job.select(*VERSION_COLUMNS), VERSION_COLUMNS, "left_anti")


def rewritten_files(files: DataFrame) -> DataFrame:
    """Paths listed with more than one version: counts, first and last time and length."""
    return (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("modification_time").alias("first_modified"),
            F.max("modification_time").alias("last_modified"),
            F.min(F.struct("modification_time", "length"))["length"].alias("first_length"),
            F.max(F.struct("modification_time", "length"))["length"].alias("last_length"),
        )
        .where(F.col("versions") > 1)
    )


def rows_per_file(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows per listed file version, 0 for files holding none."""
    counts = changes.groupBy(F.col("landing_file").alias("path"),
                             F.col("file_modified").alias("modification_time")).agg(
        F.count(F.lit(1)).alias("rows"))
    return files.select("path", "modification_time").join(counts, ["path", "modification_time"], "left").select(
        "path", "modification_time", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def progress_by_job(ledger: DataFrame) -> DataFrame:
    """Per job: distinct versions and batches recorded, how far it got, and repeated ledger rows."""
    all_cols = ledger.columns
    return ledger.groupBy("job_name").agg(
        F.count_distinct(*VERSION_COLUMNS).alias("files"),
        F.count_distinct("batch_id").alias("batches"),
        F.max("batch_id").alias("last_batch_id"),
        F.max("committed_at").alias("last_committed_at"),
        F.max("modification_time").alias("newest_file_time"),
        (F.count(F.lit(1)) - F.count_distinct(*all_cols)).alias("duplicate_rows"),
    )
