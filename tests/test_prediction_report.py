"""The report of the full-feature model, with smaller members than by default."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from equilens.plans import models as plans
from equilens.plans.common import bars


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("report"))


def test_features_are_chosen_by_the_rows_given(spark):
    rows = spark.range(300).select(
        (F.col("id") % 3).cast("int").alias("label"), (F.col("id") % 3 + F.rand(1)).alias("telling"),
        F.rand(2).alias("noise"), F.lit(1.0).alias("constant"),
    ).withColumn("copy", F.col("telling") * 3)
    assert plans.selected_features(rows, ["constant", "noise", "telling", "copy"], 2) == ["telling", "noise"]
