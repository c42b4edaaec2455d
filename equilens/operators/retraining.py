"""Retraining over time: a fresh model every quarter, from what was known by then.

A label is known once the close that decides it has been seen, so a quarter's
model learns from rows whose label was known before the quarter began, and is
measured on the quarter itself.  Nothing that happens from the quarter's first
day on can change its model.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.functions.columns import series_window
from equilens.operators.features import COMPACT_FEATURES, pooled_rows
from equilens.operators.models import evaluate

TREES, DEPTH, SEED = 100, 5, 42
LEAST_TRAINING_ROWS = 100
SESSIONS_AHEAD = 3  # of the close that decides the fixed label
FITS_AT_ONCE = 3

SCHEMA = "quarter_start date, train_rows long, test_rows long, accuracy double, weighted_f1 double, baseline_accuracy double"


def dated_rows(labelled: DataFrame, features: Sequence[str] = COMPACT_FEATURES) -> DataFrame:
    """Complete rows with their ``label``, its ``quarter`` and the day it became known."""
    known = F.lead("trade_date", SESSIONS_AHEAD).over(series_window())
    rows = pooled_rows(labelled.withColumn("known_on", known), "fixed_label", features)
    quarter = F.date_trunc("quarter", F.col("trade_date").cast("timestamp")).cast("date")
    return rows.select("symbol", "trade_date", *features, F.col("fixed_label").alias("label"), "known_on", quarter.alias("quarter"))


def fit_forest(train: DataFrame, features: Sequence[str] = COMPACT_FEATURES) -> PipelineModel:
    """A random forest on features that are scaled by the same rows."""
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED),
    ]
    return Pipeline(stages=stages).fit(train)


def retraining_history(rows: DataFrame, model_dir: str) -> DataFrame:
    """Train and measure one model for each quarter of ``rows`` (see ``dated_rows``).

    The models are saved in ``model_dir``, one folder a quarter.  Quarters are
    few, whatever the number of symbols, and only their figures reach the driver.
    """
    # Later rows come last in partitions that don't depend on them, so they don't
    # change which of the earlier ones a tree draws.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, "symbol").sortWithinPartitions("trade_date", "symbol").checkpoint()
    quarters = [r["quarter"] for r in rows.select("quarter").distinct().orderBy("quarter").collect()]

    def measure(start) -> tuple | None:
        train = rows.filter(F.col("known_on") < F.lit(start))
        classes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        if sum(classes.values()) < LEAST_TRAINING_ROWS:
            return None
        model = fit_forest(train)
        model.write().overwrite().save(f"{model_dir}/quarter={start}")
        usual = min(classes, key=lambda label: (-classes[label], label))
        scored = model.transform(rows.filter(F.col("quarter") == F.lit(start))).select("label", "prediction")
        found, baseline = evaluate(scored).first(), scored.agg(F.avg((F.col("label") == usual).cast("double"))).first()
        return start, sum(classes.values()), found["rows"], found["accuracy"], found["weighted_f1"], baseline[0]

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        measured = [m for m in pool.map(measure, quarters) if m]
    return rows.sparkSession.createDataFrame(measured, SCHEMA)
