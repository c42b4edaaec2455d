"""Table sinks: overwrite, partition upsert, idempotent append, CSV and JSON export.

Tables are plain Parquet folders.  Upserts rewrite only the partitions that
incoming rows touch (dynamic partition overwrite), after cutting lineage with
``checkpoint()`` so a job never reads and overwrites the same files at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from equilens.session import checkpoint_dir


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite", static: bool = False) -> None:
    """Write a Parquet table.  Partitioned overwrites replace only the
    partitions present in ``df`` unless ``static`` asks for the whole table.
    Rows are gathered by partition first, so that each gets few files; adaptive
    execution splits the large ones."""
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if static:
            writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def written(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and read back what was written."""
    write_table(df, path, partition_by, static=True)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def upsert_latest(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: list[str],
    order_cols: list[str],
    partition_col: str,
) -> DataFrame:
    """Merge ``incoming`` into the table at ``path``, keeping per key the row
    that is greatest by ``order_cols``; only touched partitions are rewritten.

    Loading the same rows twice, or in another order, leaves the same table.
    """
    checkpoint_dir(spark)
    existing = read_if_exists(spark, path)
    if existing is None:
        merged = incoming
    else:
        touched = incoming.select(partition_col).distinct()
        merged = existing.join(touched, partition_col, "left_semi").unionByName(incoming)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_cols])
    merged = merged.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    merged = merged.checkpoint()
    write_table(merged, path, [partition_col])
    return spark.read.parquet(path)


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append rows whose key is not in the table yet; a rerun adds nothing."""
    existing = read_if_exists(spark, path)
    fresh = df if existing is None else df.join(existing.select(*key), key, "left_anti")
    write_table(fresh, path, partition_by, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header row and read back exactly what was written."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)
