"""The search of strategy settings and the history of users' backtests."""

import datetime as dt

import pytest
from compare import assert_same
from pyspark.sql import functions as F
from equilens.operators import tuning
from equilens.plans.common import bars


def test_later_bars_never_change_the_rank(spark, data_dir):
    own = bars(spark, data_dir).filter("symbol < 'F'")
    changed = own.withColumn("close", F.when(F.col("trade_date") >= "2023-01-01", F.col("close") * (2 + F.sin(F.dayofyear("trade_date")))).otherwise(F.col("close")))
    columns = ["strategy", "periods", "stop_loss", "take_profit", "train_return_pct", "rank"]
    first, second = (tuning.strategy_tuning(b, "2023-01-01").toPandas() for b in (own, changed))
    assert_same(first[columns], second[columns], columns[:4])
    assert not first["test_return_pct"].equals(second["test_return_pct"])


def test_without_earlier_bars_settings_keep_their_order(spark, data_dir):
    got = tuning.strategy_tuning(bars(spark, data_dir).filter("symbol = 'BMXA'"), "2000-01-01", {"bollinger": ["50", "10"]}).toPandas()
    assert got["train_return_pct"].isna().all()
    assert got.sort_values("rank")["periods"].tolist() == ["50"] * 9 + ["10"] * 9


def runs_of(spark, rows):
    return spark.createDataFrame([(i, u, dt.datetime(2023, 1, t), s) for i, u, t, s in rows], "run_id long, user_id long, run_at timestamp, symbols array<string>")
