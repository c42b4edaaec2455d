"""Feature, label and feature-statistics jobs, and the rule signal's scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.columns import safe_div, series_window
from equilens.operators import features as fe
from equilens.operators import signals as sig
from equilens.plans import sentiment as sent_plans
from equilens.plans.common import INDICATORS_SQL, VALID_BARS_SQL, bars, indicators
from equilens.session import scratch_path
from equilens.sources import sinks

KEY = ["symbol", "trade_date"]


def compact_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The seven compact features per bar, written as a table to ``out_dir``
    (default: a new folder)."""
    df = fe.compact_features(bars(spark, root)).select(*KEY, *fe.COMPACT_FEATURES)
    return sinks.written(df, out_dir or scratch_path(spark, "compact-features"))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    df = fe.training_labels(indicators(spark, root))
    return df.select(*KEY, "adaptive_label", "fixed_label", "price_target")


def labelled_compact(spark: SparkSession, root: str) -> DataFrame:
    """Compact features with the fixed label, one row per bar."""
    feats = fe.compact_features(bars(spark, root)).select(*KEY, "close", *fe.COMPACT_FEATURES)
    labelled = fe.training_labels(feats.withColumn("volatility20", F.col("volatility")))
    return labelled.select(*KEY, "close", *fe.COMPACT_FEATURES, "fixed_label", "price_target")


def pooled(spark: SparkSession, root: str) -> DataFrame:
    return fe.pooled_rows(labelled_compact(spark, root))


def ml_features(spark: SparkSession, root: str, drop_empty: bool = False) -> DataFrame:
    """The full engineered feature table per bar, forward filled.

    With ``drop_empty``, feature columns without any value are left out; the
    table is then checkpointed once to count the values."""
    df = fe.ml_features(bars(spark, root))
    if not drop_empty:
        return df
    df = df.checkpoint()
    feats = [c for c in df.columns if c.startswith("f_")]
    counts = df.agg(*[F.count(c).alias(c) for c in feats]).first()
    return df.drop(*[c for c in feats if counts[c] == 0])


def sentiment_features(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment interaction terms and flags per bar (sentiment as of the bar)."""
    ind = indicators(spark, root)
    w = series_window()
    ind = ind.select(
        *KEY, "rsi14", "volume_ratio",
        (safe_div(F.col("close"), F.lag("close", 5).over(w)) - 1).alias("_m5"),
        (safe_div(F.col("close"), F.lag("close", 10).over(w)) - 1).alias("_m10"),
    )
    s = sent_plans.attach_sentiment(spark, root)
    df = ind.join(s, KEY)
    c = F.col
    flag = _flag
    return df.select(
        *KEY,
        (c("sentiment") * c("_m5")).alias("s_x_mom5"),
        (c("sentiment") * c("_m10")).alias("s_x_mom10"),
        (c("sentiment") * c("rsi14")).alias("s_x_rsi"),
        (c("sentiment") * c("volume_ratio")).alias("s_x_volume"),
        flag(c("sentiment") > 0.3).alias("positive"),
        flag(c("sentiment") < -0.3).alias("negative"),
        flag((c("sentiment") >= -0.3) & (c("sentiment") <= 0.3)).alias("neutral"),
        flag(c("articles") > 5).alias("many_articles"),
        flag(c("articles") <= 2).alias("few_articles"),
        flag(c("price_position") > 0.7).alias("high_position"),
        flag(c("price_position") < 0.3).alias("low_position"),
    )


def _flag(cond: F.Column) -> F.Column:
    """A 0/1 flag; an unknown input is 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def variance_filter(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    return fe.variance_filter(pooled(spark, root), threshold=threshold)


def correlation_filter(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    return fe.correlation_filter(pooled(spark, root), threshold=threshold)


def select_k_best(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return fe.select_k_best(pooled(spark, root), k).select("feature", "f_score", "rank", "kept")


def feature_mutual_information(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Binned mutual information of each compact feature with the fixed label,
    the alternative ranking to the ANOVA F score."""
    return fe.mutual_information(pooled(spark, root), bins=bins)


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaling parameters fitted on the training rows only."""
    train = fe.time_split(pooled(spark, root)).filter(F.col("split") == "train")
    return fe.scale_parameters(train).select("feature", "mean", "std", "median", "iqr")


def rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Rule signal and realised label of every labelled bar, from one pass over
    the indicator table (signal and labels are columns of the same rows)."""
    rows = fe.training_labels(sig.confidence_signal(indicators(spark, root)))
    return fe.rule_predictions(rows, rows)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """How well the three-factor rule signal predicts the fixed three-day label."""
    return fe.classification_metrics(rule_predictions(spark, root))


def confidence_sweep(spark: SparkSession, root: str) -> DataFrame:
    return fe.confidence_sweep(rule_predictions(spark, root))


# SQL statements stating what the feature and label jobs return.
COMPACT_FEATURES_SQL = f"""
SELECT symbol, trade_date, return_1d, return_5d,
  CASE WHEN g14 IS NULL OR l14 IS NULL THEN NULL ELSE 100 - 100 / (1 + g14 / (l14 + 1e-10)) END AS rsi,
  close / NULLIF(sma20, 0) AS close_to_sma20, close / NULLIF(sma50, 0) AS close_to_sma50,
  CASE WHEN count(return_1d) OVER w20 = 20 THEN stddev_samp(return_1d) OVER w20 END AS volatility,
  volume / NULLIF(CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END, 0) AS volume_ratio
FROM (
  SELECT *,
    CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS g14,
    CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS l14,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50
  FROM (
    SELECT *, close / NULLIF(lag(close) OVER w, 0) - 1 AS return_1d, close / NULLIF(lag(close, 5) OVER w, 0) - 1 AS return_5d,
      greatest(coalesce(close - lag(close) OVER w, 0), 0) AS gain, greatest(-coalesce(close - lag(close) OVER w, 0), 0) AS loss
    FROM ({VALID_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
  )
  WINDOW w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
WINDOW w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TRAINING_LABELS_SQL = f"""
SELECT symbol, trade_date,
  CAST(CASE WHEN f5 IS NULL OR volatility20 IS NULL THEN NULL WHEN f5 > 1.5 * volatility20 THEN 2
            WHEN f5 < -1.5 * volatility20 THEN 0 ELSE 1 END AS INTEGER) AS adaptive_label,
  CAST(CASE WHEN f3 IS NULL THEN NULL WHEN f3 > 0.02 THEN 2 WHEN f3 < -0.02 THEN 0 ELSE 1 END AS INTEGER) AS fixed_label,
  c5 AS price_target
FROM (
  SELECT *, lead(close, 5) OVER w AS c5, lead(close, 5) OVER w / NULLIF(close, 0) - 1 AS f5,
    lead(close, 3) OVER w / NULLIF(close, 0) - 1 AS f3
  FROM ({INDICATORS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
"""
