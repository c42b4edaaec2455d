"""Session helpers: table access, the shared work folder and session defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC wall clock (timestamps are UTC
# instants), adaptive execution for skew and partition coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "equilens") -> SparkSession:
    """A session with the library's defaults; clusters normally pass their own master."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (time zone, overwrite mode)
    and make sure lineage can be cut with ``checkpoint()``."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    checkpoint_dir(spark)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet`` (a file or a folder)."""
    apply_defaults(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine (local runs and tests) that names none gets a
    fresh folder, registered so that ``checkpoint()`` and the jobs' own outputs
    work.  On a cluster the executors could not see such a folder, so there the
    setting is required.
    """
    sc = spark.sparkContext
    local = sc.master.split("[")[0] == "local"
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not local:
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="equilens-ckpt-"))
    current = sc.getCheckpointDir()
    return current.removeprefix("file:") if local else current


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one job's outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "outputs", f"{label}-{uuid.uuid4().hex[:12]}")
