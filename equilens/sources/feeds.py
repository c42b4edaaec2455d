"""Ingest of the other landed feeds: universe, trade prints, orders, survey lines, news."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.columns import NY_TZ, ny_date, strip_text, trimmed_upper

# Sector display order of the universe; the benchmark funds always come last.
SECTOR_ORDER = ["technology", "financial", "real_estate", "healthcare"]
BENCHMARK_SECTOR = "benchmarks"


def sector_rank(sector: F.Column) -> F.Column:
    expr = F.when(sector == BENCHMARK_SECTOR, len(SECTOR_ORDER) + 1)
    for i, name in enumerate(SECTOR_ORDER):
        expr = expr.when(sector == name, i)
    return expr.otherwise(len(SECTOR_ORDER))


def load_universe(listings: DataFrame) -> DataFrame:
    """The universe in display order with per-sector and total counts.

    The listing table is a bounded security master, so the single ordered
    window over it is small.
    """
    order = Window.orderBy(sector_rank(F.col("sector")), F.col("sector"), F.col("list_ord"), F.col("symbol"))
    total = listings.select(F.count(F.lit(1))).scalar()
    return listings.select(
        "symbol",
        "sector",
        F.row_number().over(order).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("sector")).alias("sector_count"),
        total.alias("total"),
    )


# Regular New York session, both ends inclusive, in microseconds after midnight.
SESSION_OPEN_US = (9 * 3600 + 30 * 60) * 1_000_000
SESSION_CLOSE_US = 16 * 3600 * 1_000_000


def ny_micros_of_day(ts: F.Column) -> F.Column:
    local = F.from_utc_timestamp(ts, NY_TZ)
    return F.unix_micros(local) - F.unix_micros(F.date_trunc("day", local))


# Prints that a task compares at most.
TASK_TICKS = 1_000_000


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One row per feed sequence number, the earliest delivery.

    Keyed on ``tick_id``, which spreads evenly however skewed the symbols
    are.  A long feed is dealt over more tasks, as each sorts its share in memory.
    """
    cols = ["symbol", "ts", "price", "size", "venue", "received_at"]
    tasks = math.ceil(ticks.count() / TASK_TICKS)
    if tasks > int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        ticks = ticks.repartition(tasks, "tick_id")
    first = ticks.groupBy("tick_id").agg(F.min_by(F.struct(*cols), "received_at").alias("_t"))
    return first.select("tick_id", *[F.col(f"_t.{c}").alias(c) for c in cols])


def tick_rejection(df: DataFrame) -> F.Column:
    return (
        F.when(F.col("price").isNull() | (F.col("price") <= 0), "bad_price")
        .when(F.col("size").isNull() | (F.col("size") <= 0), "bad_size")
    )


def ingest_trade_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicated, validated prints, flagged ``regular`` inside 09:30-16:00 New York."""
    df = dedup_ticks(ticks).withColumn("reason", tick_rejection(ticks))
    micros = ny_micros_of_day(F.col("ts"))
    return df.filter(F.col("reason").isNull()).select(
        "tick_id", "symbol", "ts", "price", "size", "venue", "received_at",
        micros.between(SESSION_OPEN_US, SESSION_CLOSE_US).alias("regular"),
    )


def quarantined_ticks(ticks: DataFrame) -> DataFrame:
    return dedup_ticks(ticks).withColumn("reason", tick_rejection(ticks)).filter(F.col("reason").isNotNull())


def normalise_orders(ledger: DataFrame, dedupe: bool = True) -> DataFrame:
    """Entered orders with symbol and side cleaned, totals, New York trade date
    and a rejection reason (NULL for valid orders).  ``dedupe=False`` leaves
    repeated txn_ids to the caller (streams drop them from their order history)."""
    df = (ledger.dropDuplicates(["txn_id"]) if dedupe else ledger).withColumns(
        {"symbol": trimmed_upper("symbol"), "side": trimmed_upper("side")}
    )
    reason = (
        F.when(~F.col("side").isin("BUY", "SELL") | F.col("side").isNull(), "bad_side")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
    )
    return df.select(
        "txn_id", "portfolio_id", "symbol", "side", "quantity", "price",
        F.coalesce(F.col("commission"), F.lit(0.0)).alias("commission"),
        (F.col("quantity") * F.col("price")).alias("total"),
        ny_date("ts").alias("trade_date"),
        "ts", "recorded_at",
        reason.alias("reason"),
    )


ORDER_COLUMNS = ["txn_id", "portfolio_id", "symbol", "side", "quantity", "price", "commission", "total", "trade_date"]


def record_transactions(ledger: DataFrame, keep_time: bool = False, dedupe: bool = True) -> DataFrame:
    """Valid, deduplicated, normalised orders (``keep_time`` adds ts and recorded_at)."""
    df = normalise_orders(ledger, dedupe).filter(F.col("reason").isNull())
    return df.select(*ORDER_COLUMNS, *(["ts", "recorded_at"] if keep_time else []))


def rejected_orders(ledger: DataFrame) -> DataFrame:
    return normalise_orders(ledger).filter(F.col("reason").isNotNull())


RATINGS = ["clarity", "trust", "learning", "actionable", "satisfaction"]


def feedback_jsonl(lines: DataFrame, text_col: str = "raw") -> DataFrame:
    """Survey answers from JSON text lines; lines that are not one JSON object drop.

    ``json_object_keys`` reads the first object of a line; as the only element of
    a list, the line must hold nothing else, and strict parsing refuses single
    quotes.
    """
    raw = F.col(text_col)
    alone = F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1
    valid = F.json_object_keys(raw).isNotNull() & F.coalesce(alone, F.lit(False)) & F.try_parse_json(raw).isNotNull()

    def field(name: str) -> F.Column:
        return F.get_json_object(raw, f"$.{name}")

    return lines.filter(valid).select(
        "line_id",
        F.try_to_timestamp(field("timestamp")).alias("ts"),
        *[field(r).try_cast("int").alias(r) for r in RATINGS],
        field("comments").alias("comments"),
        field("session_id").alias("session_id"),
    )


def news_texts(news: DataFrame, as_of=None, max_summary: int = 200) -> DataFrame:
    """Every usable article once: trimmed title, '. ', summary cut at
    ``max_summary`` characters with '...'; texts under 10 characters drop.
    Articles published on a (UTC) date after ``as_of`` are ignored."""
    df = news.dropDuplicates(["article_id"])
    if as_of is not None:
        df = df.filter(F.to_date("published_at") <= F.lit(as_of).cast("date"))
    summary = strip_text(F.coalesce(F.col("summary"), F.lit("")))
    summary = F.when(F.length(summary) > max_summary, F.concat(F.substring(summary, 1, max_summary), F.lit("..."))).otherwise(summary)
    text = F.concat(strip_text(F.coalesce(F.col("title"), F.lit(""))), F.lit(". "), summary)
    return df.withColumn("text", text).filter(F.length("text") >= 10).select("symbol", "article_id", "published_at", "text")


def prepare_news(news: DataFrame, as_of=None, per_symbol: int = 10, max_summary: int = 200) -> DataFrame:
    """The newest ``per_symbol`` usable texts per symbol (rank 1 newest)."""
    w = Window.partitionBy("symbol").orderBy(F.col("published_at").desc(), F.col("article_id").desc())
    return (
        news_texts(news, as_of, max_summary)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= per_symbol)
        .select("symbol", "rank", "article_id", "published_at", "text")
    )
