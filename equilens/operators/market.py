"""Per-symbol snapshots and sector roll-ups over the validated bar table.

Per-symbol results come from window columns on the symbol partitioning
followed by one ``groupBy(symbol)`` with ``max_by`` picking the last bar, so
the second exchange only carries one partial row per symbol and partition.
Sector roll-ups join a small dimension (size-checked broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.columns import annualised_pct, ny_date, running, safe_div, series_window, trailing
from equilens.operators.indicators import with_returns

BENCHMARKS = "benchmarks"


def with_as_of(df: DataFrame, as_of, col: str = "trade_date") -> DataFrame:
    """Keep rows on or before ``as_of``; ``None`` keeps everything."""
    if as_of is None:
        return df
    return df.filter(F.col(col) <= F.lit(as_of).cast("date"))


def global_last_date(df: DataFrame, col: str = "trade_date") -> F.Column:
    """The newest date in ``df`` as a scalar subquery (run once, never collected)."""
    return df.select(F.max(col)).scalar()


def resolve_as_of(df: DataFrame, as_of) -> DataFrame:
    """Attach column ``as_of``: the given date, or the newest date in ``df``."""
    if as_of is None:
        return df.withColumn("as_of", global_last_date(df))
    return df.withColumn("as_of", F.lit(as_of).cast("date"))


def latest_quotes(bars: DataFrame, as_of=None) -> DataFrame:
    """Last close, change and volume per symbol with at least two bars."""
    df = with_returns(with_as_of(bars, as_of))
    last = df.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("trade_date", "close", "prev_close", "volume"), "trade_date").alias("_l"),
    )
    change = F.col("_l.close") - F.col("_l.prev_close")
    return last.filter(F.col("_n") >= 2).select(
        "symbol",
        F.col("_l.trade_date").alias("trade_date"),
        F.col("_l.close").alias("price"),
        change.alias("change"),
        F.coalesce(100 * safe_div(change, F.col("_l.prev_close")), F.lit(0.0)).alias("change_pct"),
        F.col("_l.volume").alias("volume"),
    )


def price_summary(bars: DataFrame) -> DataFrame:
    w = series_window()
    df = bars.withColumns(
        {
            "_prev": F.lag("close").over(w),
            "_c4": F.lag("close", 4).over(w),
            "_c19": F.lag("close", 19).over(w),
            "_first": F.first("close").over(running(w)),
            "_n": F.row_number().over(w),
            "_v5": F.avg("volume").over(trailing(w, 5)),
        }
    )
    last = df.groupBy("symbol").agg(
        F.avg("volume").alias("avg_volume"),
        F.max_by(F.struct("low", "high", "close", "volume", "_prev", "_c4", "_c19", "_first", "_n", "_v5"), "trade_date").alias("_l"),
    )
    c = F.col
    week = F.when(c("_l._n") < 5, 0.0).otherwise(100 * (safe_div(c("_l.close"), c("_l._c4")) - 1))
    month = F.when(c("_l._n") < 20, 100 * (safe_div(c("_l.close"), c("_l._first")) - 1)).otherwise(
        100 * (safe_div(c("_l.close"), c("_l._c19")) - 1)
    )
    ratio = F.when(F.coalesce(c("_l._v5"), F.lit(0.0)) == 0, 1.0).otherwise(c("_l.volume") / c("_l._v5"))
    direction = F.when(F.coalesce(c("_l.close") >= c("_l._prev"), F.lit(True)), "up").otherwise("down")
    return last.select(
        "symbol",
        c("_l.low").alias("day_low"),
        c("_l.high").alias("day_high"),
        week.alias("week_change_pct"),
        month.alias("month_change_pct"),
        "avg_volume",
        ratio.alias("volume_ratio5"),
        direction.alias("direction"),
    )


PERIODS = [1, 5, 21, 63, 126, 252]


def period_returns(bars: DataFrame) -> DataFrame:
    w = series_window()
    df = with_returns(bars)
    df = df.withColumns({f"_c{n}": F.lag("close", n).over(w) for n in PERIODS})
    df = df.withColumns({"_best": F.max("ret").over(trailing(w, 252)), "_worst": F.min("ret").over(trailing(w, 252))})
    fields = ["close", "_best", "_worst"] + [f"_c{n}" for n in PERIODS]
    last = df.groupBy("symbol").agg(F.max_by(F.struct(*fields), "trade_date").alias("_l"))
    return last.select(
        "symbol",
        *[(safe_div(F.col("_l.close"), F.col(f"_l._c{n}")) - 1).alias(f"ret_{n}") for n in PERIODS],
        F.col("_l._best").alias("best_day"),
        F.col("_l._worst").alias("worst_day"),
    )


def symbol_momentum(bars: DataFrame, n: int = 20) -> DataFrame:
    """100 (C / C[n-1] - 1) on each symbol's last bar, for symbols with n bars."""
    w = series_window()
    df = bars.withColumns({"_back": F.lag("close", n - 1).over(w), "_k": F.row_number().over(w)})
    last = df.groupBy("symbol").agg(F.max_by(F.struct("close", "_back", "_k"), "trade_date").alias("_l"))
    return last.filter(F.col("_l._k") >= n).select(
        "symbol", (100 * (safe_div(F.col("_l.close"), F.col("_l._back")) - 1)).alias("momentum")
    )


def sector_momentum(bars: DataFrame, listings: DataFrame, n: int = 20) -> DataFrame:
    members = listings.filter(F.col("sector") != BENCHMARKS).select("symbol", "sector")
    mom = symbol_momentum(bars, n)
    joined = members.join(mom, "symbol", "left")
    return joined.groupBy("sector").agg(
        F.coalesce(F.round(F.avg("momentum"), 2), F.lit(0.0)).alias("momentum"),
        F.count("momentum").alias("members_used"),
    )


def sector_performance(bars: DataFrame, listings: DataFrame, as_of=None) -> DataFrame:
    df = resolve_as_of(bars, as_of)
    month = df.filter((F.col("trade_date") <= F.col("as_of")) & (F.col("trade_date") >= F.add_months(F.col("as_of"), -1)))
    per = month.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("close", "trade_date").alias("_first"),
        F.max_by("close", "trade_date").alias("_last"),
    )
    per = per.filter(F.col("_n") >= 2).select("symbol", (100 * (F.col("_last") / F.col("_first") - 1)).alias("r"))
    dim = listings.select("symbol", "sector")
    return dim.join(per, "symbol", "left").groupBy("sector").agg(
        F.avg("r").alias("performance"), F.count(F.lit(1)).alias("members")
    )


def sector_day_returns(bars: DataFrame, listings: DataFrame, as_of=None, months: int = 6) -> DataFrame:
    """Mean daily return per (sector, trade_date) over the last ``months``."""
    df = resolve_as_of(with_returns(bars), as_of)
    df = df.filter(
        (F.col("trade_date") <= F.col("as_of"))
        & (F.col("trade_date") >= F.add_months(F.col("as_of"), -months))
        & F.col("ret").isNotNull()
    )
    dim = listings.filter(F.col("sector") != BENCHMARKS).select("symbol", "sector")
    return df.join(dim, "symbol").groupBy("sector", "trade_date").agg(F.avg("ret").alias("r"))


def sector_correlations(bars: DataFrame, listings: DataFrame, as_of=None, months: int = 6) -> DataFrame:
    """Pearson correlation of sector mean returns on shared dates, every ordered pair.

    The (sector, date) table has one row per sector and session, so the pair
    self-join grows with the calendar, not with the number of bars.
    """
    sd = sector_day_returns(bars, listings, as_of, months)
    a = sd.select(F.col("sector").alias("sector_a"), "trade_date", F.col("r").alias("ra"))
    b = sd.select(F.col("sector").alias("sector_b"), "trade_date", F.col("r").alias("rb"))
    pairs = a.join(b, "trade_date").filter(F.col("sector_a") < F.col("sector_b"))
    stats = pairs.groupBy("sector_a", "sector_b").agg(
        F.count(F.lit(1)).alias("days"),
        F.var_pop("ra").alias("_va"),
        F.var_pop("rb").alias("_vb"),
        F.corr("ra", "rb").alias("_r"),
    )
    names = listings.filter(F.col("sector") != BENCHMARKS).select("sector").distinct()
    both = names.withColumnRenamed("sector", "sector_a").join(names.withColumnRenamed("sector", "sector_b"), F.col("sector_a") < F.col("sector_b"))
    # Sectors without a shared date, or without any return, are a pair too.
    stats = both.join(stats, ["sector_a", "sector_b"], "left").withColumn("days", F.coalesce("days", F.lit(0)))
    good = (F.col("days") >= 2) & (F.col("_va") > 0) & (F.col("_vb") > 0)
    one_way = stats.select("sector_a", "sector_b", F.when(good, F.col("_r")).alias("correlation"), "days")
    other_way = one_way.select(
        F.col("sector_b").alias("sector_a"), F.col("sector_a").alias("sector_b"), "correlation", "days"
    )
    selves = names.join(sd.groupBy("sector").agg(F.count(F.lit(1)).alias("days")), "sector", "left").select(
        F.col("sector").alias("sector_a"), F.col("sector").alias("sector_b"), F.lit(1.0).alias("correlation"), F.coalesce("days", F.lit(0)).alias("days")
    )
    return one_way.unionByName(other_way).unionByName(selves)


# The three benchmark funds whose daily change sets the market mood.
MOOD_FUNDS = ["BMXA", "BMXB", "BMXC"]


def market_mood(bars: DataFrame, as_of=None) -> DataFrame:
    quotes = latest_quotes(bars.filter(F.col("symbol").isin(MOOD_FUNDS)), as_of)
    score = F.coalesce(F.sum("change_pct"), F.lit(0.0)) / 3.0
    mood = (
        F.when(F.col("mood_score") > 1, "strongly bullish")
        .when(F.col("mood_score") > 0, "moderately bullish")
        .when(F.col("mood_score") > -1, "neutral")
        .otherwise("bearish")
    )
    return quotes.agg(score.alias("mood_score")).withColumn("mood", mood)


def trailing_dividends(dividends: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    day = F.lit(as_of).cast("date")
    div = (
        dividends.dropDuplicates(["symbol", "ex_date"])
        .withColumn("ex_day", ny_date("ex_date"))
        .filter(F.col("amount").isNotNull() & (F.col("ex_day") >= F.date_sub(day, 365)) & (F.col("ex_day") <= day))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_amount"))
    )
    last_close = (
        with_as_of(bars, as_of).groupBy("symbol").agg(F.max_by("close", "trade_date").alias("_close"))
    )
    return div.join(last_close, "symbol", "left").select(
        "symbol", "payments", "total_amount", (100 * safe_div(F.col("total_amount"), F.col("_close"))).alias("trailing_yield_pct")
    )


def volatility_pct(std: F.Column) -> F.Column:
    return annualised_pct(std)


def dividends_by_date(dividends: DataFrame) -> DataFrame:
    """Dividend per share by symbol and New York ex-date; repeated rows count once."""
    each = dividends.filter("amount IS NOT NULL").select("symbol", ny_date("ex_date").alias("ex_date"), "amount").distinct()
    return each.groupBy("symbol", "ex_date").agg(F.sum("amount").alias("amount"))


def adjusted_bars(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Bars scaled down before each dividend, so that returns include the payouts.

    ``dividends`` holds symbol, ex_date (a date) and amount, one row for each date.
    A dividend lowers all earlier prices by its share of the last close before the
    ex-date; without such a close, or if it is not smaller, it is skipped.  Bars
    and dividends are ordered together, so each needs one look at its neighbours
    and no join by date range.
    """
    payouts = dividends.select("symbol", F.col("ex_date").alias("trade_date"), "amount")
    rows = bars.withColumn("amount", F.lit(None).cast("double")).unionByName(payouts, allowMissingColumns=True)
    is_bar = F.col("amount").isNull()
    # A dividend stands before the bar of its own day, which it doesn't change.
    forward = running(Window.partitionBy("symbol").orderBy("trade_date", is_bar))
    last_close = F.last("close", ignorenulls=True).over(forward)
    backward = running(Window.partitionBy("symbol").orderBy(F.col("trade_date").desc(), is_bar.desc()))
    rows = rows.withColumns({"_share": F.col("amount") / last_close, "_bars_after": F.count("close").over(backward)})
    counts = (F.col("_share") < 1) & (F.col("_bars_after") > 0)
    rows = rows.withColumn("factor", F.product(F.when(counts, 1 - F.col("_share")).otherwise(1.0)).over(backward))
    prices = [(F.col(c) * F.col("factor")).alias(c) for c in ("open", "high", "low", "close")]
    return rows.filter(is_bar).select("symbol", "trade_date", *prices, "volume", "factor")
