"""What became of past calls: each is followed to its stop or its target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.columns import series_window, stable
from equilens.operators.signals import trade_levels

# Bars after a call in which it can fill and end.
HORIZON = 10


def followed_calls(called: DataFrame) -> DataFrame:
    """Entry, stop, target and outcome of every BUY and SELL in ``called``.

    ``called`` holds one row per bar: ``symbol, trade_date, high, low, close,
    signal``.  A call fills on the first of the next bars that reaches its entry;
    from that bar on, the first to reach the stop or the target ends it, and a bar
    that reaches both counts as a stop.  Any other call has expired, or is open
    while bars are still to come.  Prices are compared at 6 decimals.
    """
    bar = F.struct("trade_date", stable("high", 6).alias("high"), stable("low", 6).alias("low"))
    ahead = F.collect_list(bar).over(series_window().rowsBetween(1, HORIZON))
    calls = called.withColumn("_next", ahead).filter(F.col("signal").isin("BUY", "SELL"))
    calls = calls.withColumns(trade_levels(F.col("signal"), F.col("close")))
    buy = F.col("signal") == "BUY"

    def falls_to(b: Column, level: str) -> Column:
        return b.low <= stable(level, 6)

    def rises_to(b: Column, level: str) -> Column:
        return b.high >= stable(level, 6)

    def stopped(b: Column) -> Column:
        return F.when(buy, falls_to(b, "stop")).otherwise(rises_to(b, "stop"))

    def reached(b: Column) -> Column:
        return F.when(buy, rises_to(b, "target")).otherwise(falls_to(b, "target"))

    fills = F.transform("_next", lambda b: F.when(buy, falls_to(b, "entry")).otherwise(rises_to(b, "entry")))
    calls = calls.withColumn("_filled", F.array_position(fills, True))
    held = F.when(F.col("_filled") > 0, F.slice("_next", F.greatest("_filled", F.lit(1)).cast("int"), HORIZON))
    calls = calls.withColumn("_end", F.get(F.filter(held, lambda b: stopped(b) | reached(b)), F.lit(0)))
    end = F.col("_end")
    outcome = (
        F.when(end.isNull(), F.when(F.size("_next") < HORIZON, "open").otherwise("expired"))
        .when(stopped(end), "stop")
        .otherwise("target")
    )
    return calls.select("symbol", "trade_date", "signal", "entry", "stop", "target", outcome.alias("outcome"), end.trade_date.alias("ended_on"))


def call_outcomes(called: DataFrame) -> DataFrame:
    """``followed_calls`` with the share of earlier calls that had succeeded by then.

    ``success_pct`` counts the calls of the same side, on any symbol, that had
    ended before the call's date, so nothing later changes it.
    """
    calls = followed_calls(called).checkpoint()
    ended = calls.filter("ended_on IS NOT NULL").select("signal", F.col("ended_on").alias("trade_date"), (F.col("outcome") == "target").cast("int").alias("won"))
    asked = calls.select("signal", "trade_date", F.lit(None).cast("int").alias("won"))
    # One row per side and date.
    days = ended.unionByName(asked).groupBy("signal", "trade_date").agg(F.sum("won").alias("_won"), F.count("won").alias("_ended"))
    before = Window.partitionBy("signal").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    success = F.try_divide(100 * F.sum("_won").over(before), F.sum("_ended").over(before))
    return calls.join(days.select("signal", "trade_date", success.alias("success_pct")), ["signal", "trade_date"]).select(*calls.columns, "success_pct")
