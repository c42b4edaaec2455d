"""Portfolio histories and yearly statements: hand cases and day-by-day replays."""

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from equilens.operators import folds, history
from equilens.plans import portfolio as plans
from equilens.plans.common import bars
from equilens.session import read_table

ORDER = "txn_id long, portfolio_id long, symbol string, side string, quantity double, price double, commission double, day date"


def day(n):
    return dt.date(2023, 12, 25) + dt.timedelta(days=n)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER).withColumn("ts", F.col("day").cast("timestamp") + F.expr("INTERVAL 15 HOURS"))


def bars_of(spark, rows):
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


HELD = [
    (1, 1, "A", "BUY", 10.0, 100.0, 0.0, day(0)),  # counts from the next session on
    (2, 1, "B", "BUY", 2.0, 50.0, 0.0, day(2)),  # never has a bar before day 4
    (3, 1, "A", "SELL", 4.0, 150.0, 5.0, day(3)),
    (4, 1, "A", "BUY", 1e9, 150.0, 0.0, day(3)),  # rejected
]
CLOSES = [("A", day(1), 110.0), ("A", day(2), 120.0), ("C", day(3), 1.0), ("B", day(4), 70.0)]


def valued(spark, held, closes):
    accounts = spark.createDataFrame([(1, 2000.0), (2, 9.0)], "portfolio_id long, initial_capital double")
    checked = folds.replay_accounts(orders(spark, held), accounts)
    got = history.portfolio_history(checked, accounts, bars_of(spark, closes)).orderBy("trade_date").collect()
    return {r["trade_date"]: tuple(r[2:]) for r in got}


def test_value_on_each_session(spark):
    got = valued(spark, HELD, CLOSES)
    assert list(got) == [day(1), day(2), day(3), day(4)]
    assert got[day(1)][:4] == (1000.0, 1100.0, 2100.0, None)
    assert got[day(2)][:3] == (900.0, 1300.0, 2200.0)
    assert got[day(3)] == pytest.approx((1495.0, 820.0, 2315.0, 2315 / 2200 - 1, 0.0))  # A keeps its close, B its cost
    assert got[day(4)][:3] == (1495.0, 860.0, 2355.0)


def test_later_orders_and_bars_change_nothing(spark):
    early = valued(spark, HELD[:2], CLOSES[:2])
    assert {d: v for d, v in valued(spark, HELD, CLOSES).items() if d in early} == early


def test_history_equals_a_daily_replay(spark, data_dir):
    accounts = read_table(spark, data_dir, "accounts").select("portfolio_id").toPandas()["portfolio_id"]
    checked = plans.validate_orders(spark, data_dir).filter("accepted")
    placed = plans.orders(spark, data_dir).select("txn_id", "symbol", "side", "quantity", "price", "trade_date", "ts")
    done = checked.join(placed, "txn_id").toPandas().sort_values(["portfolio_id", "ts", "txn_id"])
    close = bars(spark, data_dir).toPandas().pivot(index="trade_date", columns="symbol", values="close").ffill()
    want = []
    for pid, mine in done[done["portfolio_id"].isin(accounts)].groupby("portfolio_id"):
        todo, held, cash, peak, previous = list(mine.itertuples()), {}, None, 0.0, None
        for session, prices in zip(close.index, close.to_dict("records"), strict=True):
            while todo and todo[0].trade_date <= session:
                order = todo.pop(0)
                quantity, cost = held.get(order.symbol, (0.0, 0.0))
                if order.side == "BUY":
                    held[order.symbol] = quantity + order.quantity, (quantity * cost + order.quantity * order.price) / (quantity + order.quantity)
                else:
                    held[order.symbol] = quantity - order.quantity, cost
                cash = order.cash_after
            if cash is None:
                continue
            value = sum(q * (c if pd.isna(p := prices.get(s, float("nan"))) else p) for s, (q, c) in held.items() if q > 0)
            total = cash + value
            peak = max(peak, total)
            want.append((pid, session, cash, value, total, total / previous - 1 if previous else None, 100 * (total / peak - 1) if peak else None))
            previous = total
    got = plans.portfolio_history(spark, data_dir).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns), ["portfolio_id", "trade_date"], tol=1e-6)


def test_statement_of_a_partial_sale(spark):
    rows = [
        (1, 1, "A", "BUY", 10.0, 100.0, None, day(0)), (2, 1, "A", "SELL", 4.0, 150.0, 2.0, day(2)),
        (3, 1, "A", "SELL", 1.0, None, 1.0, day(3)),  # lowers the position, moves no money
        (4, 1, "B", "SELL", 1.0, 5.0, 9.0, day(3)), (5, 1, "B", "BUY", 1.0, None, 9.0, day(3)),  # do nothing
        (6, 1, "A", "SELL", 50.0, 100.0, 0.0, day(8)),  # sells the five that are left, in the next year
    ]
    # Paid on ten shares (the sale that day is too late), on five, and on none.
    paid = [("A", day(2), 1.0), ("A", day(2), 1.0), ("A", day(2), None), ("A", day(8), 3.0), ("A", day(9), 3.0), ("B", day(9), 1.0)]
    dividends = spark.createDataFrame(paid, "symbol string, d date, amount double").select("symbol", (F.col("d").cast("timestamp") + F.expr("INTERVAL 5 HOURS")).alias("ex_date"), "amount")
    accounts = spark.createDataFrame([(1,), (2,)], "portfolio_id long")
    got = history.annual_statements(folds.replay_trades(orders(spark, rows)), dividends, accounts).orderBy("year").collect()
    assert [tuple(r) for r in got] == [(1, 2023, 1000.0, 600.0, 200.0, 10.0, 3.0), (1, 2024, 0.0, 500.0, 0.0, 15.0, 0.0)]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_statements_equal_a_dated_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    accounts = set(read_table(spark, root, "accounts").toPandas()["portfolio_id"])
    placed = plans.orders(spark, root).toPandas().sort_values(["ts", "txn_id"])
    dividends = history.dividends_by_date(read_table(spark, root, "dividend_events")).toPandas()
    events = [(r.trade_date, 1, r) for r in placed.itertuples()] + [(r.ex_date, 0, r) for r in dividends.itertuples()]
    held, want = defaultdict(dict), defaultdict(lambda: [0.0] * 5)
    for date, is_order, r in sorted(events, key=lambda e: e[:2]):
        if not is_order:
            for pid, (quantity, _) in held[r.symbol].items():
                if quantity > 0:
                    want[pid, date.year][3] += quantity * r.amount
            continue
        quantity, cost = held[r.symbol].get(r.portfolio_id, (0.0, 0.0))
        sums = want[r.portfolio_id, date.year] if (r.side == "BUY" and pd.notna(r.price)) or (r.side == "SELL" and quantity > 0) else None
        if sums is None:
            continue
        sums[4] += r.commission
        if r.side == "BUY":
            sums[0] += r.quantity * r.price
            cost = (quantity * cost + r.quantity * r.price) / (quantity + r.quantity)
            quantity += r.quantity
        else:
            sold = min(quantity, r.quantity)
            if pd.notna(r.price):
                sums[1] += sold * r.price
                sums[2] += sold * (r.price - cost)
            quantity -= sold
        held[r.symbol][r.portfolio_id] = quantity, cost
    got = plans.annual_statements(spark, root).toPandas()
    rows = [(pid, year, *sums) for (pid, year), sums in want.items() if pid in accounts]
    assert_same(got, pd.DataFrame(rows, columns=got.columns), ["portfolio_id", "year"], tol=1e-6)
