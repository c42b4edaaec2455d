"""Tables and files that a job keeps in the shared folder of the session."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from equilens.session import scratch_path


def stored(df: DataFrame, label: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: what was computed is not computed again, and it
    survives the loss of executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.format(fmt).options(**options).save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)


def shared_folder(spark: SparkSession, label: str) -> str:
    """URI of a new folder that the driver and every task can reach."""
    path = scratch_path(spark, label)
    if path.startswith("/"):
        return f"file://{path}"
    return path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI, for use inside a task."""
    store, path = fs.FileSystem.from_uri(uri)
    return store, path


def publish(uri: str, name: str, write) -> str:
    """Write one file so that a repeated or lost task attempt does no harm.

    ``write(stream)`` fills a file with a name of its own; callers learn that
    name from the result rows, so files of abandoned attempts are never read.
    """
    store, folder = open_folder(uri)
    store.create_dir(folder, recursive=True)
    path = posixpath.join(folder, f"{name}-{uuid.uuid4().hex}")
    with store.open_output_stream(path) as stream:
        write(stream)
    return posixpath.basename(path)
