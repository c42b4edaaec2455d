"""Daily bars: ingest of landed vendor rows, CSV uploads, resampling, sector slices.

The validated bar table has one row per ``(symbol, trade_date)``.  All later
work partitions bars by ``symbol`` only, so ingest hash-partitions by symbol
once and the dedup window and every indicator window reuse that exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import ny_date
from equilens.sources import sinks

BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]


def latest_landings(raw: DataFrame) -> DataFrame:
    """The newest landing per (symbol, trade_date), with ``fetched_at`` kept."""
    landed = raw.select("symbol", "ts", "open", "high", "low", "close", "volume", "fetched_at").withColumn(
        "trade_date", ny_date("ts")
    )
    w = Window.partitionBy("symbol", "trade_date").orderBy(F.col("fetched_at").desc())
    return (
        landed.repartition("symbol")
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .drop("_rn", "ts")
    )


def rejection_reason(df: DataFrame) -> DataFrame:
    """Tag each landing with why it cannot be a bar (NULL when it is valid)."""
    reason = (
        F.when(F.col("close").isNull(), "null_close")
        .when(F.col("close") <= 0, "non_positive_close")
        .when(F.col("high").isNull() | F.col("low").isNull(), "null_range")
        .when(F.col("high") < F.col("low"), "high_below_low")
        .when(F.col("open").isNotNull() & (F.col("open") <= 0), "non_positive_open")
    )
    return df.withColumn("reason", reason)


def ingest_daily_bars(raw: DataFrame) -> DataFrame:
    """One validated bar per symbol and New York session.

    Per key the latest landing wins (exact repeats count once); if that row is
    invalid the key gets no bar.  Values pass through unchanged.
    """
    tagged = rejection_reason(latest_landings(raw))
    return tagged.filter(F.col("reason").isNull()).select(*BAR_COLUMNS)


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Latest landings that were rejected, with the reason."""
    tagged = rejection_reason(latest_landings(raw))
    return tagged.filter(F.col("reason").isNotNull())


def upsert_daily_bars(spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Merge a landing batch into the bar table and the quarantine.

    The newest landing of every key is kept in a landings table (with
    ``fetched_at`` and the rejection reason), so a later landing replaces an
    earlier one, valid or not, and a rerun changes nothing.  Both tables are
    laid out by month, and the months that the batch touched are rewritten; if
    one is left with no valid bar at all, the bar table is rewritten whole from
    the landings table so the replaced bars cannot linger.
    """
    tagged = rejection_reason(latest_landings(raw)).withColumn("month", F.trunc("trade_date", "month"))
    landings = table_path + "/_landings"
    merged = sinks.upsert_latest(spark, tagged, landings, ["symbol", "trade_date"], ["fetched_at"], "month")
    touched = raw.select(F.trunc(ny_date("ts"), "month").alias("month")).distinct()
    good_all = merged.filter(F.col("reason").isNull()).select(*BAR_COLUMNS, "fetched_at", "month")
    bad = merged.filter(F.col("reason").isNotNull()).drop("month")
    emptied = touched.join(good_all.select("month").distinct(), "month", "left_anti")
    if emptied.isEmpty():
        sinks.write_table(good_all.join(touched, "month", "left_semi"), table_path + "/bars", ["month"])
    else:
        sinks.write_table(good_all, table_path + "/bars", ["month"], static=True)
    sinks.write_table(bad, quarantine_path)
    return spark.read.parquet(table_path + "/bars").select(*BAR_COLUMNS)


# A cast alone would also read "12d" or "12f" as numbers.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_bar_files(lines: DataFrame) -> DataFrame:
    """Typed bars from uploaded ``<SYMBOL>_real.csv`` text lines.

    Non-numeric cells become NULL; lines without a close or a valid date drop.
    Returns the bars together with a ``dropped`` count per file.
    """
    cells = (
        lines.filter(F.col("line_no") > 1)
        .withColumn("line", F.regexp_replace(F.col("raw_line"), r"^\s+|[\s\r]+$", ""))
        .withColumn("cell", F.split("line", ","))
        .select(
            F.regexp_extract("file_name", r"^(.*)_real\.csv$", 1).alias("symbol"),
            "file_name",
            "line_no",
            F.try_to_timestamp(F.trim(F.get(F.col("cell"), 0)), F.lit("yyyy-MM-dd")).alias("_d"),
            *[
                F.when(F.trim(F.get(F.col("cell"), i)).rlike(NUMBER), F.trim(F.get(F.col("cell"), i)).try_cast("double")).alias(name)
                for i, name in enumerate(["open", "high", "low", "close", "_vol"], start=1)
            ],
        )
    )
    # try_cast accepts NaN / Infinity spellings; those are not numbers here.
    for name in ["open", "high", "low", "close", "_vol"]:
        cells = cells.withColumn(name, F.when(~F.isnan(name) & (F.abs(F.col(name)) != float("inf")), F.col(name)))
    cells = cells.withColumn("volume", F.col("_vol").cast("bigint")).withColumn("trade_date", F.to_date("_d"))
    return cells.withColumn("keep", F.col("close").isNotNull() & F.col("trade_date").isNotNull())


def ingest_bar_files(lines: DataFrame) -> DataFrame:
    return parse_bar_files(lines).filter("keep").select(*BAR_COLUMNS)


def dropped_lines_per_file(lines: DataFrame) -> DataFrame:
    parsed = parse_bar_files(lines)
    return parsed.groupBy("file_name").agg(
        F.count_if(~F.col("keep")).alias("dropped"), F.count_if(F.col("keep")).alias("kept")
    )


def resample_bars(bars: DataFrame, unit: str = "week") -> DataFrame:
    """Weekly (ISO, Monday start) or monthly bars per symbol.

    ``min_by`` / ``max_by`` pick the first open and last close inside the
    aggregate, so this is one partial-aggregated shuffle, no window.
    """
    if unit not in ("week", "month"):
        raise ValueError(f"unit must be week or month, not {unit!r}")
    start = F.date_trunc(unit, F.col("trade_date").cast("timestamp")).cast("date")
    return (
        bars.withColumn("period_start", start)
        .groupBy("symbol", "period_start")
        .agg(
            F.min_by("open", "trade_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "trade_date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
        .select("symbol", F.lit(unit).alias("unit"), "period_start", "open", "high", "low", "close", "volume", "bars")
    )


def sector_bars(bars: DataFrame, listings: DataFrame, sector: str) -> DataFrame:
    """Bars of one sector's members (semi join against a small dimension)."""
    members = listings.filter(F.col("sector") == sector).select("symbol")
    return bars.join(members, "symbol", "left_semi")


def interval_bars(ticks: DataFrame, interval: str = "1 minute", max_delay_seconds: int | None = 600) -> DataFrame:
    """Bars of any interval (``"1 minute"`` to ``"1 day"``) from clean prints.

    Regular-session prints only; with ``max_delay_seconds`` a print counts only
    if it arrived within that delay of its event time (the rule the live bars
    use).  Open and close are the prices of the first and last print by
    (ts, tick_id); one grouped aggregate with partial aggregation, keyed by
    (symbol, interval), so a busy symbol spreads over its intervals.
    """
    t = ticks.filter(F.col("regular"))
    if max_delay_seconds is not None:
        t = t.filter(F.unix_micros("received_at") - F.unix_micros("ts") <= max_delay_seconds * 1_000_000)
    order = F.struct("ts", "tick_id")
    agg = t.groupBy("symbol", F.window("ts", interval)).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return agg.select("symbol", F.col("window.start").alias("minute"), "open", "high", "low", "close", "volume", "ticks")
