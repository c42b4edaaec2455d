"""Portfolio ledgers: holdings, valuations, allocation, health, risk and limits.

Holdings come from the replay fold; everything after it is joins and
aggregates keyed by portfolio.  Prices join on symbol, whose hot keys (a
popular fund held by many portfolios) are split by AQE's skew-join handling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.columns import TRADING_DAYS, annualised_pct, running, safe_div, series_window, trailing, trimmed_upper
from equilens.operators.market import with_as_of


def last_two_closes(bars: DataFrame, as_of) -> DataFrame:
    """Per symbol: the last close on or before ``as_of`` and the close before it."""
    w = series_window()
    df = with_as_of(bars, as_of).withColumn("_prev", F.lag("close").over(w))
    return df.groupBy("symbol").agg(F.max_by(F.struct("close", "_prev"), "trade_date").alias("_l")).select(
        "symbol", F.col("_l.close").alias("_close"), F.col("_l._prev").alias("_prev_close")
    )


def position_values(holdings: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    px = last_two_closes(bars, as_of)
    df = holdings.join(px, "symbol", "left")
    price = F.coalesce(F.col("_close"), F.col("avg_price"))
    df = df.withColumn("price", price).withColumns(
        {
            "value": F.col("quantity") * F.col("price"),
            "cost_basis": F.col("quantity") * F.col("avg_price"),
        }
    )
    gain = F.col("value") - F.col("cost_basis")
    day = F.when(F.col("_close").isNotNull() & F.col("_prev_close").isNotNull(), F.col("quantity") * (F.col("_close") - F.col("_prev_close"))).otherwise(0.0)
    return df.select(
        "portfolio_id", "symbol", "quantity", "price", "value", "cost_basis",
        gain.alias("gain"),
        F.when(F.col("cost_basis") > 0, 100 * gain / F.col("cost_basis")).otherwise(0.0).alias("gain_pct"),
        day.alias("day_change"),
    )


def portfolio_summary(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    agg = positions.groupBy("portfolio_id").agg(
        F.sum("value").alias("_pv"), F.sum("day_change").alias("_dc"), F.count(F.lit(1)).alias("_n")
    )
    df = accounts.select("portfolio_id", F.coalesce("cash", F.lit(0.0)).alias("cash"), "initial_capital").join(agg, "portfolio_id", "left")
    df = df.select(
        "portfolio_id", "cash", "initial_capital",
        F.coalesce("_pv", F.lit(0.0)).alias("positions_value"),
        F.coalesce("_dc", F.lit(0.0)).alias("day_change"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("positions"),
    ).withColumn("total_value", F.col("cash") + F.col("positions_value"))
    base = F.col("total_value") - F.col("day_change")
    total_return = F.col("total_value") - F.col("initial_capital")
    tv = F.col("total_value")
    return df.select(
        "portfolio_id", "cash", "positions_value", "total_value", "day_change",
        F.when(base > 0, 100 * F.col("day_change") / base).otherwise(0.0).alias("daily_return_pct"),
        total_return.alias("total_return"),
        F.when(F.col("initial_capital") > 0, 100 * total_return / F.col("initial_capital")).otherwise(0.0).alias("total_return_pct"),
        F.when(tv > 0, 100 * F.col("positions_value") / tv).otherwise(0.0).alias("invested_pct"),
        F.when(tv > 0, 100 * F.col("cash") / tv).otherwise(0.0).alias("cash_pct"),
        "positions",
    )


def allocation(accounts: DataFrame, positions: DataFrame, listings: DataFrame) -> DataFrame:
    cash = accounts.select("portfolio_id", F.lit("Cash").alias("name"), F.coalesce("cash", F.lit(0.0)).alias("value"))
    by_symbol = positions.select("portfolio_id", F.col("symbol").alias("name"), "value").unionByName(cash)
    dim = listings.select("symbol", "sector")
    by_sector = (
        positions.join(dim, "symbol", "left")
        .groupBy("portfolio_id", F.coalesce("sector", F.lit("Other")).alias("name"))
        .agg(F.sum("value").alias("value"))
        .unionByName(cash)
        .filter(F.col("value") > 0)
    )
    levels = by_symbol.withColumn("level", F.lit("symbol")).unionByName(by_sector.withColumn("level", F.lit("sector")))
    total = F.sum("value").over(Window.partitionBy("portfolio_id", "level"))
    return levels.select("portfolio_id", "level", "name", "value", safe_div(F.col("value"), total).alias("share"))


def portfolio_health(summary: DataFrame) -> DataFrame:
    c = F.col
    return summary.select(
        "portfolio_id",
        F.when(c("day_change") > 0, "up").when(c("day_change") < 0, "down").otherwise("flat").alias("day"),
        F.when(c("total_value") > 120000, "strong").when(c("total_value") < 95000, "weak").otherwise("normal").alias("strength"),
        F.when(c("positions") < 3, "low").when(c("positions") > 10, "high").otherwise("moderate").alias("diversification"),
        (c("daily_return_pct") > 2).alias("take_profits"),
        (c("daily_return_pct") < -2).alias("review_stops"),
        (c("total_value") > 110000).alias("rebalance"),
    )


def ranked_holdings(positions: DataFrame) -> DataFrame:
    w = Window.partitionBy("portfolio_id").orderBy(F.col("value").desc(), F.col("symbol"))
    return positions.select("portfolio_id", F.row_number().over(w).cast("int").alias("rank"), "symbol", "value")


def current_portfolios(accounts: DataFrame) -> DataFrame:
    active = accounts.filter(F.col("is_active"))
    newest = active.groupBy("user_id").agg(
        F.max_by(F.struct("portfolio_id", "cash", "initial_capital", "risk_tolerance", "created_at"), F.struct("created_at", "portfolio_id")).alias("_p")
    )
    return newest.select("user_id", *[F.col(f"_p.{c}").alias(c) for c in ["portfolio_id", "cash", "initial_capital", "risk_tolerance", "created_at"]])


def recent_transactions(ledger: DataFrame, limit: int = 50) -> DataFrame:
    w = Window.partitionBy("portfolio_id").orderBy(F.col("ts").desc(), F.col("txn_id").desc())
    return (
        ledger.dropDuplicates(["txn_id"])
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= limit)
        .select("portfolio_id", "rank", "txn_id", "symbol", "side", "quantity", "price", "ts")
    )


def symbol_risk(bars: DataFrame) -> DataFrame:
    """Per symbol on its last bar: drawdown from the running peak close (percent)
    and 20-bar annualised volatility (percent)."""
    w = series_window()
    df = bars.withColumn("_ret", F.col("close") / F.lag("close").over(w) - 1).withColumns(
        {
            "_peak": F.max("close").over(running(w)),
            "_vol": F.when(F.count("_ret").over(trailing(w, 20)) == 20, F.stddev_samp("_ret").over(trailing(w, 20))),
        }
    )
    last = df.groupBy("symbol").agg(F.max_by(F.struct("close", "_peak", "_vol"), "trade_date").alias("_l"))
    return last.select(
        "symbol",
        (100 * (F.col("_l.close") - F.col("_l._peak")) / F.col("_l._peak")).alias("drawdown_pct"),
        annualised_pct(F.col("_l._vol")).alias("volatility_pct"),
    )


def risk_alerts(positions: DataFrame, summary: DataFrame, bars: DataFrame) -> DataFrame:
    """Positions above a fifth of their portfolio, and held symbols in deep
    drawdown or volatile: up to three alerts from each position's one row."""
    held = positions.select("portfolio_id", "symbol", "value").join(summary.select("portfolio_id", "total_value"), "portfolio_id", "left")
    held = held.join(symbol_risk(bars), "symbol", "left")
    share = safe_div(F.col("value"), F.col("total_value"))

    def alert(fires: F.Column, kind: str, severity: str, measure: F.Column) -> F.Column:
        return F.when(fires, F.struct(F.lit(kind).alias("kind"), F.lit(severity).alias("severity"), measure.alias("measure")))

    raised = F.array_compact(F.array(
        alert(share > 0.20, "concentration", "warning", 100 * share),
        alert(F.col("drawdown_pct") < -15, "drawdown", "error", F.col("drawdown_pct")),
        alert(F.col("volatility_pct") > 30, "volatility", "warning", F.col("volatility_pct")),
    ))
    return held.select("portfolio_id", "symbol", F.inline(raised))


# Risk profiles: most positions allowed per profile; one position's share cap.
POSITION_LIMITS = {"conservative": 5, "moderate": 8, "aggressive": 12}
MAX_POSITION_SHARE = 0.10


def risk_limit_breaches(current: DataFrame, positions: DataFrame, summary: DataFrame) -> DataFrame:
    profile = F.coalesce(F.lower(F.trim(F.col("risk_tolerance"))), F.lit("moderate"))
    limit = F.lit(POSITION_LIMITS["moderate"])
    for name, n in POSITION_LIMITS.items():
        limit = F.when(profile == name, n).otherwise(limit)
    cur = current.select("portfolio_id", limit.cast("double").alias("_limit"))
    counts = cur.join(summary.select("portfolio_id", "positions", "total_value"), "portfolio_id")
    too_many = counts.filter(F.col("positions") > F.col("_limit")).select(
        "portfolio_id", F.lit("position_count").alias("kind"), F.lit(None).cast("string").alias("symbol"),
        F.col("positions").cast("double").alias("measure"), F.col("_limit").alias("limit"),
    )
    sized = counts.join(positions.select("portfolio_id", "symbol", "value"), "portfolio_id").withColumn(
        "_share", safe_div(F.col("value"), F.col("total_value"))
    )
    too_big = sized.filter(F.col("_share") > MAX_POSITION_SHARE).select(
        "portfolio_id", F.lit("position_size").alias("kind"), "symbol", F.col("_share").alias("measure"), F.lit(MAX_POSITION_SHARE).alias("limit")
    )
    return too_many.unionByName(too_big)


# Daily portfolio values that a task computes at most, unless one portfolio has more.
TASK_VALUES = 1_000_000


def dealt_by_portfolio(rows: DataFrame, portfolios: int, sessions: int) -> DataFrame:
    """Deal ``rows``, which become daily values of ``portfolios``, over enough tasks for these."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, math.ceil(portfolios * sessions / TASK_VALUES)), "portfolio_id")


def holdings_history(holdings: DataFrame, bars: DataFrame, as_of, since=None) -> DataFrame:
    """Value of each portfolio's current positions on every session up to ``as_of``
    (from ``since`` on, when given), quantities held constant.

    A position is valued at its last close on or before the session; one whose
    symbol never had a bar counts at its average cost.  The series of a portfolio
    starts when all its other positions have a close.
    """
    bars = with_as_of(bars, as_of).filter(F.col("close").isNotNull()).select("symbol", "trade_date", "close")
    # One row per session, so the unpartitioned window stays small.
    sessions = bars.select("trade_date").distinct().withColumn("_n", F.row_number().over(Window.orderBy("trade_date")))
    sessions = sessions.checkpoint()
    days = sessions.count()
    last = F.lead("_n").over(Window.partitionBy("symbol").orderBy("_n"))
    dated = bars.join(sessions, "trade_date").withColumn("_to", F.coalesce(last, F.lit(days + 1)) - 1)
    closes = dated.select("symbol", "close", F.explode(F.sequence("_n", "_to")).alias("_n")).join(sessions, "_n")
    if since is not None:
        closes = closes.filter(F.col("trade_date") >= F.lit(since).cast("date"))
    own = Window.partitionBy("portfolio_id")
    held = holdings.join(bars.select("symbol", F.lit(True).alias("_traded")).distinct(), "symbol", "left")
    at_cost = F.sum(F.when(F.col("_traded").isNull(), F.col("quantity") * F.col("avg_price")).otherwise(0.0)).over(own)
    held = held.select("portfolio_id", "symbol", "quantity", F.count("_traded").over(own).alias("_held"), at_cost.alias("_at_cost")).checkpoint()
    portfolios = held.select("portfolio_id").distinct().count()
    # A position travels to its portfolio with all closes in one array, which has no gaps, and meets the sessions there.
    series = closes.groupBy("symbol").agg(F.min("_n").alias("_first"), F.array_sort(F.collect_list(F.struct("_n", "close")))["close"].alias("_closes"))
    priced = dealt_by_portfolio(held.join(series, "symbol").drop("symbol"), portfolios, days).select("*", F.posexplode("_closes").alias("_k", "close"))
    daily = priced.groupBy("portfolio_id", (F.col("_first") + F.col("_k")).alias("_n"))
    value = daily.agg((F.sum(F.col("quantity") * F.col("close")) + F.first("_at_cost")).alias("value"), F.count("*").alias("_priced"), F.first("_held").alias("_held"))
    value = value.join(F.broadcast(sessions), "_n")
    return value.filter("_priced = _held").select("portfolio_id", "trade_date", "value")


def benchmark_comparison(holdings: DataFrame, bars: DataFrame, as_of, benchmark: str = "BMXA", since=None) -> DataFrame:
    """Compounded portfolio and benchmark returns on shared dates, first date 0, and alpha."""
    hist = holdings_history(holdings, bars, as_of, since)
    bench = with_as_of(bars, as_of).filter(F.col("symbol") == benchmark).select("trade_date", F.col("close").alias("_b"))
    df = hist.join(bench, "trade_date")
    w = Window.partitionBy("portfolio_id").orderBy("trade_date")
    first = running(w)
    df = df.withColumns(
        {
            "portfolio_return": F.col("value") / F.first("value").over(first) - 1,
            "benchmark_return": F.col("_b") / F.first("_b").over(first) - 1,
        }
    )
    return df.select(
        "portfolio_id", "trade_date", "portfolio_return", "benchmark_return",
        (F.col("portfolio_return") - F.col("benchmark_return")).alias("alpha"),
    )


def portfolio_risk(holdings: DataFrame, bars: DataFrame, as_of, benchmark: str = "BMXA", since=None) -> DataFrame:
    """Sharpe, annual volatility, maximum drawdown and beta of each portfolio's
    current book against a benchmark fund, over its daily value series."""
    hist = holdings_history(holdings, bars, as_of, since)
    bench = with_as_of(bars, as_of).filter(F.col("symbol") == benchmark).select("symbol", "trade_date", F.col("close").alias("_b"))
    bench = bench.withColumn("_br", F.col("_b") / F.lag("_b").over(series_window()) - 1)
    w = Window.partitionBy("portfolio_id").orderBy("trade_date")
    df = hist.withColumns(
        {"_r": F.col("value") / F.lag("value").over(w) - 1, "_peak": F.max("value").over(running(w))}
    ).join(bench.select("trade_date", "_br"), "trade_date", "left")
    root = TRADING_DAYS ** 0.5
    agg = df.groupBy("portfolio_id").agg(
        F.avg("_r").alias("_m"),
        F.stddev_pop("_r").alias("_s"),
        F.min(100 * (F.col("value") - F.col("_peak")) / F.col("_peak")).alias("_dd"),
        F.regr_slope("_r", "_br").alias("beta"),
        F.count("_r").alias("days"),
    )
    return agg.select(
        "portfolio_id",
        F.when(F.col("_s") > 0, root * F.col("_m") / F.col("_s")).otherwise(0.0).alias("sharpe"),
        (F.coalesce("_s", F.lit(0.0)) * root * 100).alias("volatility_pct"),
        (-F.coalesce("_dd", F.lit(0.0))).alias("max_drawdown_pct"),
        "beta",
        "days",
    )


def rebalance_suggestions(positions: DataFrame, targets: DataFrame | None = None, tolerance: float = 0.05) -> DataFrame:
    """Compare each position's share of invested value with a target weight.

    ``targets`` (portfolio_id, symbol, target_weight) defaults to equal weights
    over the held positions.  Suggests reduce, increase or add (a target not
    held) when the gap exceeds ``tolerance``; positions within it are omitted.
    """
    w = Window.partitionBy("portfolio_id")
    held = positions.select("portfolio_id", "symbol", "value").withColumns(
        {"weight": safe_div(F.col("value"), F.sum("value").over(w)), "_invested": F.sum("value").over(w)}
    )
    if targets is None:
        targets = held.select("portfolio_id", "symbol", (1.0 / F.count(F.lit(1)).over(w)).alias("target_weight"))
    invested = held.groupBy("portfolio_id").agg(F.first("_invested").alias("_inv"))
    df = held.drop("_invested").join(targets, ["portfolio_id", "symbol"], "full_outer").join(invested, "portfolio_id", "left")
    weight = F.coalesce("weight", F.lit(0.0))
    target = F.coalesce("target_weight", F.lit(0.0))
    gap = target - weight
    action = (
        F.when(F.col("value").isNull() & (target > 0), "add")
        .when(gap < -tolerance, "reduce")
        .when(gap > tolerance, "increase")
    )
    return df.select(
        "portfolio_id", "symbol", weight.alias("weight"), target.alias("target_weight"), action.alias("action"),
        (gap * F.coalesce("_inv", F.lit(0.0))).alias("trade_value"),
    ).filter(F.col("action").isNotNull())


def clean_symbol(c: str) -> F.Column:
    return trimmed_upper(c)
