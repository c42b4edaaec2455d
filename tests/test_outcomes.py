"""Past calls followed to their end, against a bar-by-bar replay."""

import datetime as dt
import random

import pytest

from equilens.operators import outcomes
from equilens.plans import signals as plans


def made_up_bars(seed=3, symbols=("A", "B", "C"), n=90):
    """Random walks with wide bars, so that all outcomes occur."""
    rng = random.Random(seed)
    rows = []
    for symbol in symbols:
        close = 100.0
        for i in range(n):
            close *= 1 + rng.uniform(-0.04, 0.04)
            low, high = close * (1 - rng.uniform(0, 0.03)), close * (1 + rng.uniform(0, 0.03))
            rows.append((symbol, dt.date(2023, 1, 1) + dt.timedelta(days=i), high, low, close, rng.choice(["BUY", "SELL", "HOLD"])))
    return rows


def followed(rows):
    """The outcome of each call, one bar after another."""
    found = {}
    for n, (symbol, day, _, _, close, signal) in enumerate(rows):
        if signal == "HOLD":
            continue
        side = 1 if signal == "BUY" else -1
        entry = close * (1 - 0.005 * side)
        stop, target = entry * (1 - 0.05 * side), entry * (1 + 0.10 * side)
        ahead = [r for r in rows[n + 1 : n + 11] if r[0] == symbol]
        outcome, ended, filled = ("expired" if len(ahead) == 10 else "open"), None, False
        for _, date, high, low, _, _ in ahead:
            against, along = (low, high) if side == 1 else (high, low)
            filled = filled or round(side * against, 6) <= round(side * entry, 6)
            if filled and round(side * against, 6) <= round(side * stop, 6):
                outcome, ended = "stop", date
            elif filled and round(side * along, 6) >= round(side * target, 6):
                outcome, ended = "target", date
            if ended:
                break
        found[symbol, day] = (signal, outcome, ended)
    return found


def outcomes_of(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, trade_date date, high double, low double, close double, signal string")
    return {(r["symbol"], r["trade_date"]): r for r in outcomes.call_outcomes(df.repartition(3)).collect()}


def test_calls_end_as_in_a_replay(spark):
    rows = made_up_bars()
    want, got = followed(rows), outcomes_of(spark, rows)
    assert {k: (r["signal"], r["outcome"], r["ended_on"]) for k, r in got.items()} == want
    assert {o for _, o, _ in want.values()} == {"stop", "target", "expired", "open"}
    for (_, day), r in got.items():
        earlier = [o for s, o, ended in want.values() if s == r["signal"] and ended and ended < day]
        assert r["success_pct"] == (pytest.approx(100 * earlier.count("target") / len(earlier)) if earlier else None)


def test_later_bars_leave_success_as_it_was(spark):
    rows = made_up_bars()
    cut = dt.date(2023, 2, 20)
    early = outcomes_of(spark, [r for r in rows if r[1] <= cut])
    late = outcomes_of(spark, rows)
    assert early and all(late[k]["success_pct"] == r["success_pct"] for k, r in early.items())


def test_a_bar_that_reaches_both_levels_is_a_stop(spark):
    day = dt.date(2023, 5, 1)
    rows = [("A", day, 101.0, 99.0, 100.0, "BUY"), ("A", day + dt.timedelta(days=1), 120.0, 80.0, 100.0, "HOLD")]
    assert outcomes_of(spark, rows)["A", day]["outcome"] == "stop"


def test_every_call_of_the_table_is_followed(spark, data_dir):
    calls = plans.confidence_signal(spark, data_dir).filter("signal != 'HOLD'").count()
    assert plans.call_outcomes(spark, data_dir).count() == calls > 0
