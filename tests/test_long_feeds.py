"""Work that is dealt out by the number of rows, so that a task's share stays as it is."""

import datetime as dt

from pyspark.sql import functions as F
from equilens.sources import feeds


def test_a_long_print_feed_gets_more_tasks(spark, monkeypatch):
    at = F.timestamp_seconds(1_700_000_000 + F.col("tick_id"))
    # Made-up prints, each delivered twice.
    ticks = spark.range(1000).select(
        (F.col("id") % 500).alias("tick_id"), F.lit("AAAAA").alias("symbol"), F.lit(5.0).alias("price"), F.lit(1).cast("long").alias("size"), F.lit("X").alias("venue")
    ).withColumns({"ts": at, "received_at": at})
    monkeypatch.setattr(feeds, "TASK_TICKS", 50)
    clean = feeds.ingest_trade_ticks(ticks)
    assert clean.rdd.getNumPartitions() == 20
    assert clean.count() == clean.select("tick_id").distinct().count() == 500
