"""Session settings and shared folders the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tributary job assumes: file times and change times are UTC
# wall-clock times, so the session converts instants in UTC; adaptive
# execution broadcasts small join sides only after measuring them, splits
# skewed join partitions and coalesces small shuffle partitions; plain Parquet
# outputs (ledger, logs) use zstd. Readers that are given many files or folders
# look them up in a limited number of tasks, by default it is one task per path.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tributary",
                  extra_conf: dict | None = None) -> SparkSession:
    """Start (or reuse) a session with the settings tributary expects."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the settings tributary relies on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Working tables, staged rows and stream checkpoints live below it, so that
    they survive the loss of any executor. A local session without the setting
    gets a folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tributary-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run's tables."""
    path = os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str):
    """Read a table stored as ``<root>/<name>.parquet`` (in a session with the settings above)."""
    if any(spark.conf.get(key, None) != value for key, value in RECOMMENDED_CONF.items()):
        apply_conf(spark)
    return spark.read.parquet(table_path(root, name))
