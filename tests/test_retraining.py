"""Quarterly retraining: what each model learns from, and that it can't look ahead."""

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from equilens.operators import retraining
from equilens.plans import features

SPLIT = "2022-04-01"


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    few = retraining.dated_rows(features.labelled_compact(spark, data_dir)).filter(f"trade_date < date '{SPLIT}' + INTERVAL 3 MONTHS AND symbol < 'H'")
    return few.filter("trade_date >= '2021-10-01'").checkpoint()


@pytest.fixture(scope="module")
def history(rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    return retraining.retraining_history(rows, folder).toPandas().set_index("quarter_start"), folder


def test_counts_and_baseline(rows, history):
    got, all_rows = history[0], rows.toPandas()
    assert len(got) == 2  # the first quarter has nothing before it
    for start, row in got.iterrows():
        train = all_rows[all_rows["known_on"] < start]
        test = all_rows[all_rows["quarter"] == start]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert row["baseline_accuracy"] == pytest.approx((test["label"] == train["label"].mode()[0]).mean())
        assert 0 <= row["weighted_f1"] <= 1


def test_a_label_is_known_three_sessions_later(spark):
    days = pd.bdate_range("2022-03-21", periods=12).date
    table = spark.createDataFrame([("A", d, 1.0, 1) for d in days], "symbol string, trade_date date, x double, fixed_label int")
    got = {r["trade_date"]: r["known_on"] for r in retraining.dated_rows(table, ["x"]).collect()}
    assert [got[d] for d in days] == [*days[3:], None, None, None]


def test_later_bars_change_no_model(spark, rows, history, tmp_path):
    later = F.col("trade_date") >= SPLIT
    changed = rows.withColumns({c: F.when(later, -F.col(c)).otherwise(F.col(c)) for c in ("rsi", "return_5d")})
    changed = changed.filter(~later | (F.crc32(F.col("symbol").cast("binary")) % 3 > 0))
    retraining.retraining_history(changed.withColumn("label", F.when(F.col("known_on") >= SPLIT, 0).otherwise(F.col("label"))), str(tmp_path))
    first, second = (PipelineModel.load(f"{folder}/quarter={SPLIT}").stages[-1].toDebugString.split("\n", 1)[1] for folder in (history[1], tmp_path))
    assert first == second
