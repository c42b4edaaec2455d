"""Small hand-built cases with known answers, and brute-force replays of the
path-dependent jobs over the test tables."""

import datetime as dt

import pandas as pd
import pytest
from compare import assert_same
from pyspark.sql import functions as F
from equilens.operators import folds
from equilens.operators import reports
from equilens.plans import portfolio as pplans
from equilens.plans import watchlists as wplans
from equilens.session import read_table
from equilens.sources import feeds


def _day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def test_holdings_example(spark):
    rows = [
        (1, 1, "A", "BUY", 10.0, 100.0, 1),
        (2, 1, "A", "SELL", 5.0, 120.0, 2),
        (3, 1, "A", "BUY", 5.0, 200.0, 3),
        (4, 1, "B", "SELL", 5.0, 10.0, 4),  # never bought: no effect
        (5, 1, "C", "BUY", 5.0, 10.0, 5),
        (6, 1, "C", "SELL", 7.0, 10.0, 6),  # sells more than held: removed
        (7, 1, "D", "BUY", 5.0, None, 7),  # no price: no effect
    ]
    orders = spark.createDataFrame(rows, "txn_id long, portfolio_id long, symbol string, side string, quantity double, price double, t int")
    orders = orders.withColumn("ts", F.timestamp_seconds("t"))
    held = {(r["symbol"]): (r["quantity"], r["avg_price"]) for r in folds.replay_holdings(orders).collect()}
    assert held == {"A": (10.0, 150.0)}


def brute_holdings(orders: pd.DataFrame) -> dict:
    state = {}
    for r in orders.sort_values(["portfolio_id", "ts", "txn_id"]).itertuples():
        key = (r.portfolio_id, r.symbol)
        q, avg = state.get(key, (0.0, 0.0))
        if r.side == "BUY":
            if pd.notna(r.price):
                avg = (q * avg + r.quantity * r.price) / (q + r.quantity)
                q += r.quantity
        elif q > 0:
            q -= r.quantity
            if q <= 0:
                q, avg = 0.0, 0.0
        state[key] = (q, avg)
    return {k: v for k, v in state.items() if v[0] > 0}


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_holdings_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    orders = feeds.record_transactions(read_table(spark, root, "ledger_txns"), keep_time=True).toPandas()
    want = brute_holdings(orders)
    got = {(r["portfolio_id"], r["symbol"]): (r["quantity"], r["avg_price"]) for r in pplans.holdings_from_ledger(spark, root).collect()}
    assert set(got) == set(want)
    for k, (q, a) in want.items():
        assert got[k][0] == pytest.approx(q) and got[k][1] == pytest.approx(a)


def test_validation_matches_brute_force(spark, data_dir):
    orders = feeds.record_transactions(read_table(spark, data_dir, "ledger_txns"), keep_time=True).toPandas()
    capital = {r["portfolio_id"]: r["initial_capital"] for r in read_table(spark, data_dir, "accounts").collect()}
    want = {}
    for pid, grp in orders.sort_values(["ts", "txn_id"]).groupby("portfolio_id", sort=False):
        cash, held = float(capital.get(pid, 0.0)), {}
        for r in grp.itertuples():
            comm = 0.0 if pd.isna(r.commission) else r.commission
            q = held.get(r.symbol, 0.0)
            if pd.isna(r.price):
                ok = False
            elif r.side == "BUY":
                ok = r.quantity * r.price + comm <= cash
                if ok:
                    cash -= r.quantity * r.price + comm
                    held[r.symbol] = q + r.quantity
            else:
                ok = q > 0 and q >= r.quantity
                if ok:
                    cash += r.quantity * r.price - comm
                    held[r.symbol] = q - r.quantity
            want[r.txn_id] = (ok, cash)
    got = {r["txn_id"]: (r["accepted"], r["cash_after"]) for r in pplans.validate_orders(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, (ok, cash) in want.items():
        assert got[k][0] == ok and got[k][1] == pytest.approx(cash)


def brute_watchlists(events: pd.DataFrame) -> dict:
    lists = {}
    for r in events.sort_values(["user_id", "ts", "event_id"]).itertuples():
        cur = lists.get(r.user_id, [])
        syms = [s.strip().upper() for s in (r.symbols if r.symbols is not None else []) if s is not None and s.strip()]
        action = r.action.strip().lower()
        if action == "set":
            cur = []
            for s in syms:
                if s not in cur:
                    cur.append(s)
        elif action == "add":
            for s in syms:
                if s not in cur:
                    cur.append(s)
        elif action == "remove":
            cur = [s for s in cur if s not in syms]
        lists[r.user_id] = cur
    return lists


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_watchlists_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    events = read_table(spark, root, "watch_events").toPandas()
    want = brute_watchlists(events)
    got = {r["user_id"]: list(r["symbols"]) for r in wplans.current_watchlists(spark, root).collect()}
    assert got == want


def test_feedback_report_example(spark):
    answers = spark.createDataFrame(
        [(i, 4, 4, 4, 4, 4) for i in range(3)], "line_id long, clarity int, trust int, learning int, actionable int, satisfaction int"
    )
    r = reports.feedback_report(answers).first()
    assert r["clarity_success"] == 100.0 and r["usability"] == pytest.approx(75.0) and r["clarity_target_met"]
    empty = reports.feedback_report(answers.limit(0)).first()
    assert empty["responses"] == 0 and empty["usability"] == 0.0 and not empty["trust_target_met"]


def test_feedback_lines_skip_malformed(spark):
    # made-up survey lines, some deliberately broken
    lines = spark.createDataFrame(
        [(1, '{"clarity": 5, "timestamp": "2023-01-02T03:04:05"}'), (2, "[1, 2]"), (3, "not json"), (4, "{}"), (5, '{"clarity": 4'), (6, "")],
        "line_id long, raw string",
    )
    got = {r["line_id"]: r for r in feeds.feedback_jsonl(lines).collect()}
    assert set(got) == {1, 4}
    assert got[1]["clarity"] == 5 and got[1]["ts"] == dt.datetime(2023, 1, 2, 3, 4, 5)


def test_results_ignore_partition_count(spark, data_dir):
    from equilens.plans import signals

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = signals.all_indicators(spark, data_dir).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        b = signals.all_indicators(spark, data_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(a, b, ["symbol", "trade_date"], tol=1e-12)


def test_money_and_percent_text(spark):
    from equilens.operators.reports import money_text, signed_pct_text

    df = spark.createDataFrame([(1.5e9, 2.345), (2_500_000.0, -1.0), (1_234.0, 0.0), (12.345, 0.125)], "v double, p double")
    out = df.select(money_text(F.col("v")).alias("m"), signed_pct_text(F.col("p")).alias("t")).collect()
    assert [r["m"] for r in out] == ["$1.50B", "$2.50M", "$1.2K", "$12.35"]
    assert [r["t"] for r in out] == ["+2.35%", "-1.00%", "+0.00%", "+0.13%"]


def test_market_clock(spark):
    from equilens.functions.clock import market_session

    # New York times: Friday 10:00 (open), Friday 17:00 (closed, next open Monday),
    # Saturday noon, Monday 08:00 (opens the same day), Wednesday 16:00 (last open minute)
    local = ["2024-01-05 10:00:00", "2024-01-05 17:00:00", "2024-01-06 12:00:00", "2024-01-08 08:00:00", "2024-01-10 16:00:00"]
    df = spark.createDataFrame([(t,) for t in local], "t string").select(
        F.to_utc_timestamp(F.col("t").cast("timestamp"), "America/New_York").alias("ts")
    )
    rows = df.select(*market_session(F.col("ts"))).collect()
    assert [r["is_open"] for r in rows] == [True, False, False, False, True]
    assert rows[0]["minutes_to_close"] == 360.0 and rows[4]["minutes_to_close"] == 0.0
    opens = [r["next_open"] for r in rows]
    assert opens[1] == opens[2] == dt.datetime(2024, 1, 8, 14, 30)
    assert opens[3] == dt.datetime(2024, 1, 8, 14, 30) and opens[0] == dt.datetime(2024, 1, 8, 14, 30)


def test_recent_predictions_reads_history(spark, data_dir):
    from equilens.plans import models as mplans
    from equilens.session import scratch_path

    out = scratch_path(spark, "predictions")
    n = mplans.score_signals(spark, data_dir, out_dir=out).count()
    mplans.score_signals(spark, data_dir, out_dir=out)
    history = spark.read.parquet(f"{out}/history")
    assert history.count() == n  # the rerun on the same tables added nothing
    assert len(history.select("model_version").distinct().first()[0]) > 2
    recent = mplans.recent_predictions(spark, out, limit=3).collect()
    assert len(recent) == min(3, n)
    one = mplans.recent_predictions(spark, out, symbol=recent[0]["symbol"]).collect()
    assert all(r["symbol"] == recent[0]["symbol"] for r in one)


def test_short_replies_fall_back_to_the_template(spark, data_dir):
    from equilens.plans import signals

    req = signals.explanation_requests(spark, data_dir).collect()
    assert len(req) >= 1
    key = req[0]["key"]
    # made-up model replies: one too short to use, one long enough
    short = spark.createDataFrame([(key, "Too short.")], "key string, reply string")
    long_text = "A reply long enough to be used as it is, well over fifty characters."
    long = spark.createDataFrame([(key, long_text)], "key string, reply string")
    a = signals.explanation_requests(spark, data_dir, replies=short).filter(F.col("key") == key).first()
    b = signals.explanation_requests(spark, data_dir, replies=long).filter(F.col("key") == key).first()
    assert a["explanation"] != "Too short." and "confidence" in a["explanation"]
    assert b["explanation"] == long_text
