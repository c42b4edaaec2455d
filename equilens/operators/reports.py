"""Report tables: survey summary, human-readable money and percent columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATINGS = ["clarity", "trust", "learning", "actionable", "satisfaction"]
SUCCESS = ["clarity", "trust", "learning"]
USABILITY_ITEMS = ["satisfaction", "trust", "actionable"]


def feedback_report(answers: DataFrame) -> DataFrame:
    """One row: responses, mean ratings, success rates (share rated 4 or more),
    targets met at 80 and a usability score on 0 to 100."""
    aggs = [F.count(F.lit(1)).alias("responses")]
    aggs += [F.avg(r).alias(f"mean_{r}") for r in RATINGS]
    aggs += [(100 * F.try_divide(F.count_if(F.col(r) >= 4), F.count(r))).alias(f"{r}_success") for r in SUCCESS]
    df = answers.agg(*aggs)
    means = [F.col(f"mean_{r}") - 1 for r in USABILITY_ITEMS]
    have = sum(F.col(f"mean_{r}").isNotNull().cast("int") for r in USABILITY_ITEMS)
    total = sum(F.coalesce(m, F.lit(0.0)) for m in means)
    usability = F.when(have > 0, 25 * total / have).otherwise(0.0)
    out = df.select(
        "responses",
        *[F.coalesce(F.col(f"mean_{r}"), F.lit(0.0)).alias(f"mean_{r}") for r in RATINGS],
        *[F.coalesce(F.col(f"{r}_success"), F.lit(0.0)).alias(f"{r}_success") for r in SUCCESS],
        usability.alias("usability"),
    )
    return out.select(
        "responses",
        *[f"mean_{r}" for r in RATINGS],
        *[f"{r}_success" for r in SUCCESS],
        (F.col("clarity_success") >= 80).alias("clarity_target_met"),
        (F.col("trust_success") >= 80).alias("trust_target_met"),
        "usability",
    )


def money_text(value: Column) -> Column:
    """'$1.23B', '$4.56M', '$7.8K' or '$12.34'; rounded half away from zero first."""
    a = F.abs(value)
    return (
        F.when(a >= 1e9, F.concat(F.lit("$"), F.format_string("%.2f", F.round(value / 1e9, 2)), F.lit("B")))
        .when(a >= 1e6, F.concat(F.lit("$"), F.format_string("%.2f", F.round(value / 1e6, 2)), F.lit("M")))
        .when(a >= 1e3, F.concat(F.lit("$"), F.format_string("%.1f", F.round(value / 1e3, 1)), F.lit("K")))
        .otherwise(F.concat(F.lit("$"), F.format_string("%.2f", F.round(value, 2))))
    )


def signed_pct_text(value: Column) -> Column:
    return F.concat(F.format_string("%+.2f", F.round(value, 2)), F.lit("%"))


def age_text(start: Column, end: Column) -> Column:
    """Elapsed time as minutes, hours or days."""
    minutes = (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000.0
    return (
        F.when(minutes < 60, F.concat(F.floor(minutes).cast("string"), F.lit("m ago")))
        .when(minutes < 1440, F.concat(F.floor(minutes / 60).cast("string"), F.lit("h ago")))
        .otherwise(F.concat(F.floor(minutes / 1440).cast("string"), F.lit("d ago")))
    )


def format_report_columns(positions: DataFrame) -> DataFrame:
    return positions.select(
        "portfolio_id",
        "symbol",
        money_text(F.col("value")).alias("value_text"),
        signed_pct_text(F.col("gain_pct")).alias("gain_pct_text"),
        F.concat(F.col("symbol"), F.lit(": "), F.col("quantity").cast("string"), F.lit(" @ "), money_text(F.col("value"))).alias("line"),
    )
