"""Path-dependent replays as streaming folds over sorted partitions.

Holdings, order validation and backtests depend on every earlier row of their
group (average cost after partial sales, cash after rejections, exits that
depend on the entry price), so running sums cannot express them.  Each fold
hash-partitions by its group key, sorts within partitions by (key, time) and
walks the Arrow batches of a partition in order, carrying only the current
group's small state across batch boundaries.  Memory is bounded by that state,
not by the size of a group, so a hot portfolio or symbol never has to fit in
one pandas frame; its rows still run in one task because the replay is
inherently sequential.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def sorted_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    kernel: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: T.StructType,
) -> DataFrame:
    """Run ``kernel`` over each partition's batches, sorted by ``keys + order``."""
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(kernel, schema)


def _val(x):
    return None if x is None or (isinstance(x, float) and np.isnan(x)) else x


HOLDING_SCHEMA = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
    ]
)


def holdings_kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay BUY / SELL orders into (quantity, average cost) per (portfolio, symbol).

    A priced BUY moves the quantity-weighted average cost; a SELL of a held
    symbol lowers the quantity and keeps the cost; reaching zero or below
    removes the position.  Unheld sales and unpriced buys change nothing.
    """
    cur = None
    q = avg = 0.0
    for pdf in batches:
        out = []
        pids = pdf["portfolio_id"].to_numpy()
        syms = pdf["symbol"].to_numpy()
        sides = pdf["side"].to_numpy()
        qtys = pdf["quantity"].to_numpy(dtype="float64")
        prices = pdf["price"].to_numpy(dtype="float64", na_value=np.nan)
        for i in range(len(pdf)):
            key = (pids[i], syms[i])
            if key != cur:
                if cur is not None and q > 0:
                    out.append((cur[0], cur[1], q, avg))
                cur, q, avg = key, 0.0, 0.0
            qty, price = qtys[i], prices[i]
            if sides[i] == "BUY":
                if not np.isnan(price):
                    avg = (q * avg + qty * price) / (q + qty)
                    q = q + qty
            elif q > 0:
                q = q - qty
                if q <= 0:
                    q, avg = 0.0, 0.0
        if out:
            yield pd.DataFrame(out, columns=["portfolio_id", "symbol", "quantity", "avg_price"])
    if cur is not None and q > 0:
        yield pd.DataFrame([(cur[0], cur[1], q, avg)], columns=["portfolio_id", "symbol", "quantity", "avg_price"])


def replay_holdings(orders: DataFrame) -> DataFrame:
    """Current holdings from normalised orders, replayed in (ts, txn_id) order."""
    cols = orders.select("portfolio_id", "symbol", "side", "quantity", "price", "ts", "txn_id")
    return sorted_fold(cols, ["portfolio_id", "symbol"], ["ts", "txn_id"], holdings_kernel, HOLDING_SCHEMA)


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("cash_after", T.DoubleType()),
        T.StructField("held_after", T.DoubleType()),
    ]
)
# What the replay tells beside the verdict: the order's symbol and time, and the average cost held after it.
VALIDATED_SCHEMA = T.StructType(
    [
        *VALIDATION_SCHEMA.fields,
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("avg_after", T.DoubleType()),
    ]
)


def validation_kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accept or reject each order of a portfolio against its cash and holdings."""
    cur = None
    cash = 0.0
    held: dict[str, list[float]] = {}
    for pdf in batches:
        out = []
        pids = pdf["portfolio_id"].to_numpy()
        tids = pdf["txn_id"].to_numpy()
        syms = pdf["symbol"].to_numpy()
        times = pdf["ts"]
        sides = pdf["side"].to_numpy()
        qtys = pdf["quantity"].to_numpy(dtype="float64")
        prices = pdf["price"].to_numpy(dtype="float64", na_value=np.nan)
        comms = pdf["commission"].to_numpy(dtype="float64", na_value=0.0)
        caps = pdf["initial_capital"].to_numpy(dtype="float64", na_value=0.0)
        for i in range(len(pdf)):
            if pids[i] != cur:
                cur, cash, held = pids[i], float(caps[i]), {}
            sym, qty, price, comm = syms[i], qtys[i], prices[i], comms[i]
            pos = held.get(sym, [0.0, 0.0])
            reason = None
            if np.isnan(price):
                reason = "no_price"
            elif sides[i] == "BUY":
                cost = qty * price + comm
                if cost <= cash:
                    cash -= cost
                    pos = [pos[0] + qty, (pos[0] * pos[1] + qty * price) / (pos[0] + qty)]
                    held[sym] = pos
                else:
                    reason = "insufficient_cash"
            else:
                if pos[0] > 0 and pos[0] >= qty:
                    cash += qty * price - comm
                    left = pos[0] - qty
                    if left <= 0:
                        held.pop(sym, None)
                        pos = [0.0, 0.0]
                    else:
                        pos = [left, pos[1]]
                        held[sym] = pos
                else:
                    reason = "oversell"
            quantity, avg = held.get(sym, [0.0, 0.0])
            out.append((tids[i], cur, reason is None, reason, cash, quantity, sym, times.iat[i], avg))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in VALIDATED_SCHEMA.fields])


def replay_accounts(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every order with its verdict and the portfolio's cash and position after it."""
    capital = accounts.select("portfolio_id", "initial_capital")
    cols = orders.join(capital, "portfolio_id", "left").select(
        "portfolio_id", "txn_id", "symbol", "side", "quantity", "price", "commission", "initial_capital", "ts"
    )
    return sorted_fold(cols, ["portfolio_id"], ["ts", "txn_id"], validation_kernel, VALIDATED_SCHEMA)


def validate_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    return replay_accounts(orders, accounts).select(VALIDATION_SCHEMA.fieldNames())


TRADE_SCHEMA = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("held_after", T.DoubleType()),
        T.StructField("bought", T.DoubleType()),
        T.StructField("sold", T.DoubleType()),
        T.StructField("realised_gain", T.DoubleType()),
        T.StructField("commission", T.DoubleType()),
    ]
)


def trade_kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The orders that change a position, by the rules of ``holdings_kernel``,
    with the money that each moved.  A sale counts for what was held; one without
    a price lowers the position but moves no money."""
    cur = None
    q = avg = 0.0
    for pdf in batches:
        out = []
        rows = zip(*(pdf[c] for c in ("portfolio_id", "symbol", "ts", "txn_id", "side", "quantity", "price", "commission")), strict=True)
        for pid, sym, ts, txn, side, qty, price, commission in rows:
            if (pid, sym) != cur:
                cur, q, avg = (pid, sym), 0.0, 0.0
            bought = sold = gain = 0.0
            if side == "BUY":
                if pd.isna(price):
                    continue
                bought = qty * price
                avg = (q * avg + bought) / (q + qty)
                q += qty
            elif q > 0:
                if pd.notna(price):
                    sold = min(qty, q) * price
                    gain = min(qty, q) * (price - avg)
                q = max(q - qty, 0.0)
            else:
                continue
            out.append((pid, sym, ts, txn, q, bought, sold, gain, 0.0 if pd.isna(commission) else commission))
        if out:
            yield pd.DataFrame(out, columns=TRADE_SCHEMA.fieldNames())


def replay_trades(orders: DataFrame) -> DataFrame:
    """Every order that changes a position, in (ts, txn_id) order per position."""
    cols = orders.select("portfolio_id", "symbol", "ts", "txn_id", "side", "quantity", "price", "commission")
    return sorted_fold(cols, ["portfolio_id", "symbol"], ["ts", "txn_id"], trade_kernel, TRADE_SCHEMA)


BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("initial_capital", T.DoubleType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("cash", T.DoubleType()),
        T.StructField("shares", T.DoubleType()),
        T.StructField("equity", T.DoubleType()),
        T.StructField("entered", T.BooleanType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("entry_price", T.DoubleType()),
        T.StructField("trade_shares", T.DoubleType()),
        T.StructField("pnl", T.DoubleType()),
        T.StructField("exit_reason", T.StringType()),
    ]
)


def backtest_kernel(batches: Iterator[pd.DataFrame], runs: list[dict]) -> Iterator[pd.DataFrame]:
    """Long-only, one-position simulation per (run, strategy, symbol), fills at the close.

    Rows carry ``is_last`` (the group's last bar); ``runs`` are the parameter sets,
    each of which passes over the same rows.  Emits one row per bar and run with the
    state after that bar; exit bars carry the closed trade.
    """
    cur, step = None, 0
    # Of each run: cash, shares, entry price, entry date, entry step.
    states: list[tuple] = [(0.0, 0.0, 0.0, None, -1)] * len(runs)
    for pdf in batches:
        steps = []
        for key in zip(pdf["strategy"].to_numpy(), pdf["symbol"].to_numpy(), strict=True):
            cur, step = key, step + 1 if key == cur else 1
            steps.append(step)
        dates, closes = pdf["trade_date"].to_numpy(), pdf["close"].to_numpy(dtype="float64")
        rows = list(zip(steps, closes.tolist(), pdf["signal"].tolist(), pdf["is_last"].tolist(), strict=True))
        for k, run in enumerate(runs):
            capital, size, comm, slip = (float(run[c]) for c in ("initial_capital", "position_size", "commission", "slippage"))
            stop, take = run["stop_loss"], run["take_profit"]
            cash, shares, entry_price, entry_date, entry_step = states[k]
            after, entries, exits = [], [], []
            for i, (step_now, c, sig, is_last) in enumerate(rows):
                if step_now == 1:
                    cash, shares, entry_price, entry_date, entry_step = capital, 0.0, 0.0, None, -1
                exit_reason = None
                if shares > 0 and step_now > entry_step:
                    r = c / entry_price - 1
                    if sig == -1:
                        exit_reason = "signal"
                    elif r >= take:
                        exit_reason = "take_profit"
                    elif r <= -stop:
                        exit_reason = "stop_loss"
                    elif is_last:
                        exit_reason = "end"
                    if exit_reason is not None:
                        proceeds = shares * c * (1 - slip) * (1 - comm)
                        cash += proceeds
                        exits.append((i, entry_date, entry_price, shares, proceeds - shares * entry_price, exit_reason))
                        shares = 0.0
                if shares == 0 and exit_reason is None and sig == 1:
                    fill = c * (1 + slip)
                    n = size * cash / fill
                    cost = n * fill * (1 + comm)
                    if cost <= cash:
                        cash -= cost
                        shares, entry_price, entry_date, entry_step = n, fill, dates[i], step_now
                        entries.append(i)
                after.append((cash, shares))
            states[k] = (cash, shares, entry_price, entry_date, entry_step)
            if not after:
                continue
            held = np.array(after)
            out = pdf[["strategy", "symbol", "trade_date"]].assign(
                run_id=run["run_id"], initial_capital=capital, step=steps, close=closes, cash=held[:, 0], shares=held[:, 1],
                equity=held[:, 0] + held[:, 1] * closes, entered=np.isin(np.arange(len(pdf)), entries),
            )
            trades = pd.DataFrame(exits, columns=["i", "entry_date", "entry_price", "trade_shares", "pnl", "exit_reason"]).set_index("i")
            yield out.reset_index(drop=True).join(trades)[BACKTEST_SCHEMA.fieldNames()]


def run_backtests(signals: DataFrame, runs: list[dict]) -> DataFrame:
    """``signals``: strategy, symbol, trade_date, close, signal and is_last, with all rows of a
    (strategy, symbol) in one partition.  ``runs``: the parameter sets (run_id, initial_capital,
    position_size, stop_loss, take_profit, commission, slippage), each simulated on every group."""
    ordered = signals.sortWithinPartitions("strategy", "symbol", "trade_date")
    return ordered.mapInPandas(lambda batches: backtest_kernel(batches, runs), BACKTEST_SCHEMA)
