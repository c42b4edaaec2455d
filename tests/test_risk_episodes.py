"""Periods in breach of a risk limit, against a walk over the sessions."""

import datetime as dt
import random
import statistics

import pytest

from equilens.operators import history
from equilens.plans import portfolio as plans

PROFILES = {1: " Conservative", 2: None, 3: "AGGRESSIVE", 4: "bold"}
LIMITS = {1: (15, 10), 2: (25, 15), 3: (35, 25), 4: (25, 15)}


def made_up_history(sessions=120):
    """Values that swing more in some months than in others."""
    rng, rows = random.Random(5), []
    for portfolio in PROFILES:
        value, peak, last = 100.0, 100.0, None
        for i in range(sessions):
            value *= 1 + rng.uniform(-1, 1) * (0.05 if i // 30 % 2 else 0.008)
            peak = max(peak, value)
            change = None if last is None or i == 50 else value / last - 1
            rows.append((portfolio, dt.date(2023, 1, 1) + dt.timedelta(days=i), change, 100 * (value / peak - 1)))
            last = value
    return rows


def walked(rows):
    found = []
    for portfolio in PROFILES:
        mine = [r for r in rows if r[0] == portfolio]
        for kind, limit in zip(("volatility", "drawdown"), LIMITS[portfolio], strict=True):
            run = []
            for i, (_, day, _, drawdown) in enumerate(mine):
                returns = [r[2] for r in mine[max(0, i - 19) : i + 1]]
                full = len(returns) == 20 and None not in returns
                measure = -drawdown if kind == "drawdown" else statistics.stdev(returns) * 252**0.5 * 100 if full else 0
                if measure > limit:
                    run.append((day, measure))
                if run and (measure <= limit or i == len(mine) - 1):
                    found.append((portfolio, kind, run[0][0], run[-1][0], len(run), pytest.approx(max(m for _, m in run)), limit, run[-1][0] == mine[-1][1]))
                    run = []
    return sorted(found, key=lambda r: r[:3])


def episodes(spark, rows):
    accounts = spark.createDataFrame(list(PROFILES.items()), "portfolio_id long, risk_tolerance string")
    df = spark.createDataFrame(rows, "portfolio_id long, trade_date date, daily_return double, drawdown_pct double")
    return sorted(map(tuple, history.risk_episodes(df.repartition(3), accounts).collect()))


def test_episodes_equal_a_walk_over_the_sessions(spark):
    rows = made_up_history()
    got = episodes(spark, rows)
    assert got == walked(rows)
    assert {r[1] for r in got} == {"volatility", "drawdown"} and {r[-1] for r in got} == {True, False}


def test_later_sessions_leave_ended_episodes_alone(spark):
    rows = made_up_history()
    early = episodes(spark, [r for r in rows if r[1] < dt.date(2023, 3, 20)])
    ended = {r for r in early if not r[-1]}
    assert ended and ended <= set(episodes(spark, rows))


def test_episodes_of_the_stored_portfolios(spark, data_dir):
    rows = plans.risk_episodes(spark, data_dir).collect()
    assert rows and all(r["worst"] > r["limit"] and r["start_date"] <= r["end_date"] for r in rows)
