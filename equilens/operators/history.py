"""Portfolios over time: their value on every session, the periods in which they
were too risky, and yearly statements.

All start from a replay of the orders, which gives the position after each of
them.  A position then stands until the next order, so it is an interval that
meets prices by (symbol, block of sessions) and dividends by (symbol, ex-date).
Keys that hold the time spread a fund that most portfolios own over several tasks.
An interval travels to its portfolio whole, with an array of closes, and becomes
one row per session only there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.columns import annualised_pct, full_std, ny_date, running, series_window, strip_text
from equilens.operators.market import dividends_by_date
from equilens.operators.portfolio import dealt_by_portfolio


def trading_calendar(bars: DataFrame, dates: DataFrame) -> DataFrame:
    """Number the sessions of ``bars`` and map each of ``dates`` (trade_date) to the
    first session on or after it.  One row per date, so the single window is small."""
    both = bars.select("trade_date", F.lit(1).alias("_is")).distinct().unionByName(dates.select("trade_date", F.lit(0).alias("_is")).distinct())
    days = both.groupBy("trade_date").agg(F.max("_is").alias("is_session"))
    before = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("session", F.coalesce(F.sum("is_session").over(before), F.lit(0)))


BLOCK_SESSIONS = 64


def until_next(rows: DataFrame, keys: list[str], last: Column) -> DataFrame:
    """Adds ``until``: the session before that of the next row of the same key."""
    following = F.lead("session").over(Window.partitionBy(*keys).orderBy("session"))
    return rows.withColumn("until", F.coalesce(following - 1, last))


def close_blocks(closes: DataFrame, last: Column) -> DataFrame:
    """The closes of each symbol (``session``, ``close``) as one array for every block of sessions.

    A session without a close has the one before it, so an array has no gaps from
    its session ``first`` on.
    """
    daily = until_next(closes, ["symbol"], last).select("symbol", "close", F.explode(F.sequence("session", "until")).alias("session"))
    ordered = F.array_sort(F.collect_list(F.struct("session", "close")))
    blocks = daily.groupBy("symbol", F.floor(F.col("session") / BLOCK_SESSIONS).alias("block"))
    return blocks.agg(F.min("session").alias("first"), ordered["close"].alias("closes"))


def with_closes(held: DataFrame, blocks: DataFrame) -> DataFrame:
    """Cut the intervals ``session`` to ``until`` at the blocks and add their ``closes``, which begin at session ``first``."""
    block = F.explode(F.sequence(F.floor(F.col("session") / BLOCK_SESSIONS), F.floor(F.col("until") / BLOCK_SESSIONS)))
    cut = held.withColumn("block", block).withColumns({
        "session": F.greatest("session", F.col("block") * BLOCK_SESSIONS),
        "until": F.least("until", (F.col("block") + 1) * BLOCK_SESSIONS - 1),
    })
    start = F.greatest("session", "first")
    own = F.slice("closes", (start - F.col("first") + 1).cast("int"), F.greatest(F.col("until") - start + 1, F.lit(0)).cast("int"))
    return cut.join(blocks, ["symbol", "block"], "left").withColumns({"closes": own, "first": start}).drop("block")


def portfolio_history(orders: DataFrame, accounts: DataFrame, bars: DataFrame) -> DataFrame:
    """Cash, positions, daily return and drawdown of every portfolio on every session.

    ``orders`` are those of ``replay_accounts``; only accepted ones count, from
    their trade date on.  A symbol without a bar on a session keeps its last
    close; before its first one a position counts at its average cost.  Nothing
    that is dated later changes a row.
    """
    done = orders.filter("accepted").withColumn("trade_date", ny_date("ts")).join(accounts.select("portfolio_id"), "portfolio_id", "left_semi")
    done = done.select("portfolio_id", "symbol", "trade_date", "cash_after", "held_after", "avg_after", F.struct("ts", "txn_id").alias("_at")).checkpoint()
    calendar = trading_calendar(bars, done).checkpoint()
    sessions = calendar.filter("is_session = 1").select("session", "trade_date")
    last = sessions.agg(F.max("session")).scalar()
    # Orders after the last session wait for the next one.
    dated = done.join(calendar, "trade_date").filter(F.col("session") <= last)

    cash = dated.groupBy("portfolio_id", "session").agg(F.max_by("cash_after", "_at").alias("cash"))
    cash = until_next(cash, ["portfolio_id"], last)
    held = dated.groupBy("portfolio_id", "symbol", "session").agg(F.max_by(F.struct("held_after", "avg_after"), "_at").alias("_p"))
    held = until_next(held, ["portfolio_id", "symbol"], last).select("portfolio_id", "symbol", "session", "until", "_p.*").filter("held_after > 0")
    positions = with_closes(held, close_blocks(bars.join(sessions, "trade_date").select("symbol", "session", "close"), last)).drop("symbol")

    # Cash has a row on every session of a portfolio, positions may have none.
    rows = dealt_by_portfolio(cash.unionByName(positions, allowMissingColumns=True), done.select("portfolio_id").distinct().count(), sessions.count())
    rows = rows.select("*", F.explode(F.sequence("session", "until")).alias("_on")).drop("session").withColumnRenamed("_on", "session")
    close = F.get("closes", (F.col("session") - F.col("first")).cast("int"))
    value = F.coalesce(F.col("held_after") * F.coalesce(close, "avg_after"), F.lit(0.0))
    daily = rows.groupBy("portfolio_id", "session").agg(F.max("cash").alias("cash"), F.sum(value).alias("positions_value"))
    daily = daily.withColumn("total_value", F.col("cash") + F.col("positions_value"))
    order = Window.partitionBy("portfolio_id").orderBy("session")
    before, peak = F.lag("total_value").over(order), F.max("total_value").over(running(order))
    return (
        daily.withColumns({
            "daily_return": F.when(before > 0, F.col("total_value") / before - 1),
            "drawdown_pct": F.when(peak > 0, 100 * (F.col("total_value") / peak - 1)),
        })
        .join(F.broadcast(sessions), "session")
        .select("portfolio_id", "trade_date", "cash", "positions_value", "total_value", "daily_return", "drawdown_pct")
    )


# Highest yearly volatility and drawdown in percent that each risk profile accepts.
RISK_LIMITS = {"conservative": (15.0, 10.0), "moderate": (25.0, 15.0), "aggressive": (35.0, 25.0)}


def risk_episodes(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Unbroken runs of sessions on which a portfolio exceeded a limit of its profile.

    ``history`` is that of ``portfolio_history``.  Volatility covers the last 20
    sessions and has no value before there are 20 returns.  A profile that is
    missing or unknown counts as moderate.  Later sessions only change an episode
    that is still ongoing.
    """
    profile = F.lower(strip_text("risk_tolerance"))
    limits = [F.lit(limit) for limit in RISK_LIMITS["moderate"]]
    for name, values in RISK_LIMITS.items():
        limits = [F.when(profile == name, value).otherwise(rest) for value, rest in zip(values, limits, strict=True)]
    rows = history.join(accounts.select("portfolio_id", limits[0].alias("_volatility"), limits[1].alias("_drawdown")), "portfolio_id")
    order = series_window("portfolio_id")
    measures = {"volatility": annualised_pct(full_std("daily_return", order, 20)), "drawdown": -F.col("drawdown_pct")}
    kinds = [F.struct(F.lit(kind).alias("kind"), m.alias("measure"), F.col(f"_{kind}").alias("limit")) for kind, m in measures.items()]
    both = rows.select("portfolio_id", "trade_date", F.lead("trade_date").over(order).isNull().alias("is_last"), F.array(*kinds).alias("_kinds"))
    measured = both.select("portfolio_id", "trade_date", "is_last", F.inline("_kinds"))
    breach = F.coalesce(F.col("measure") > F.col("limit"), F.lit(False))
    # The sessions of an episode have equally many calm ones before them.
    calm = F.count_if(~breach).over(running(series_window(["portfolio_id", "kind"])))
    episodes = measured.withColumn("_calm", calm).filter(breach).groupBy("portfolio_id", "kind", "limit", "_calm")
    return episodes.agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count("*").alias("sessions"),
        F.max("measure").alias("worst"),
        F.bool_or("is_last").alias("ongoing"),
    ).select("portfolio_id", "kind", "start_date", "end_date", "sessions", "worst", "limit", "ongoing")


def annual_statements(trades: DataFrame, dividends: DataFrame, accounts: DataFrame) -> DataFrame:
    """Purchases, sales, realised gains, dividends and commissions per portfolio and year.

    ``trades`` are those of ``replay_trades``.  A dividend is paid on what was
    held after all orders dated before the ex-date.
    """
    dated = trades.withColumn("trade_date", ny_date("ts")).join(accounts.select("portfolio_id"), "portfolio_id", "left_semi")
    money = ["bought", "sold", "realised_gain", "commission"]
    # One row per position and day: what a day moved, and what was held at its end.
    days = dated.groupBy("portfolio_id", "symbol", "trade_date").agg(
        F.max_by("held_after", F.struct("ts", "txn_id")).alias("held"), *[F.sum(c).alias(c) for c in money]
    ).checkpoint()
    following = F.lead("trade_date").over(Window.partitionBy("portfolio_id", "symbol").orderBy("trade_date"))
    held = days.select("portfolio_id", "symbol", "held", "trade_date", following.alias("_next")).filter("held > 0")
    paid = held.join(dividends_by_date(dividends), "symbol").filter(
        (F.col("ex_date") > F.col("trade_date")) & (F.col("_next").isNull() | (F.col("ex_date") <= F.col("_next")))
    )
    zero = F.lit(0.0)
    rows = days.select("portfolio_id", F.year("trade_date").alias("year"), *money, zero.alias("dividends")).unionByName(
        paid.select("portfolio_id", F.year("ex_date").alias("year"), *[zero.alias(c) for c in money], (F.col("held") * F.col("amount")).alias("dividends"))
    )
    sums = rows.groupBy("portfolio_id", "year").agg(*[F.sum(c).alias(c) for c in [*money, "dividends"]])
    return sums.select("portfolio_id", "year", "bought", "sold", "realised_gain", "dividends", F.col("commission").alias("commissions"))
