"""Dividend-adjusted bars and price reactions to news."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from equilens.operators import market
from equilens.plans import market as market_plans
from equilens.plans.common import bars
from equilens.session import read_table

BARS = "symbol string, trade_date date, open double, high double, low double, close double, volume long"


def day(n):
    return dt.date(2023, 6, 5) + dt.timedelta(days=n)  # a Monday


def closes(spark, symbol, values):
    return spark.createDataFrame([(symbol, day(n), None, v + 1, v - 1, v, 7) for n, v in values.items()], BARS)


def test_earlier_prices_are_lowered(spark):
    paid = [(0, 5.0), (1, 2.0), (3, 200.0), (4, 10.0), (9, 3.0)]  # without a close, counted, too large, counted, after the last bar
    dividends = spark.createDataFrame([("A", day(n), a) for n, a in paid], "symbol string, ex_date date, amount double")
    got = market.adjusted_bars(closes(spark, "A", {0: 100.0, 1: 99.0, 2: 50.0, 5: 40.0}), dividends).orderBy("trade_date").collect()
    assert [r["factor"] for r in got] == pytest.approx([0.98 * 0.8, 0.8, 0.8, 1.0])
    assert [r["close"] for r in got] == pytest.approx([78.4, 79.2, 40.0, 40.0])
    assert got[0]["high"] == pytest.approx(101 * 0.784)
    assert (got[0]["open"], got[0]["volume"]) == (None, 7)


def test_two_dividends_on_one_day_add_up(spark):
    events = [("A", dt.datetime(2023, 6, 6, 4), a) for a in (1.0, 1.0, 3.0, None)]  # midnight in New York; one is repeated
    dividends = market.dividends_by_date(spark.createDataFrame(events, "symbol string, ex_date timestamp, amount double"))
    got = market.adjusted_bars(closes(spark, "A", {0: 100.0, 1: 96.0}), dividends).orderBy("trade_date").collect()
    assert [r["factor"] for r in got] == pytest.approx([0.96, 1.0])


def test_adjusted_bars_equal_a_walk_backwards(spark, data_dir):
    paid = read_table(spark, data_dir, "dividend_events").select("symbol", F.to_date("ex_date").alias("d"), "amount").distinct().toPandas()
    paid = paid[paid["amount"] > 0].groupby(["symbol", "d"])["amount"].sum()
    want = []
    for symbol, own in bars(spark, data_dir).toPandas().sort_values("trade_date").groupby("symbol"):
        factor = np.ones(len(own))
        dates, close = own["trade_date"].to_numpy(), own["close"].to_numpy()
        for ex_date, amount in (paid[symbol] if symbol in paid else pd.Series(dtype=float)).items():
            before = dates < ex_date
            if before.any() and ex_date <= dates[-1] and amount < close[before][-1]:
                factor[before] *= 1 - amount / close[before][-1]
        own = own.assign(factor=factor, **{c: own[c] * factor for c in ("open", "high", "low", "close")})
        want.append(own)
    got = market_plans.adjusted_bars(spark, data_dir).toPandas()
    assert (got["factor"] < 1).any()
    assert_same(got, pd.concat(want)[list(got.columns)], ["symbol", "trade_date"])
