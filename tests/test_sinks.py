"""The jobs' write paths: idempotent upserts and appends, exports and saved outputs."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from equilens.plans import features, market, models, portfolio, signals
from equilens.session import scratch_path


def test_bar_upsert_is_idempotent_and_keeps_latest(spark, data_dir):
    out = scratch_path(spark, "bars")
    first = market.ingest_daily_bars(spark, data_dir, out_dir=out).orderBy("symbol", "trade_date").collect()
    again = market.ingest_daily_bars(spark, data_dir, out_dir=out).orderBy("symbol", "trade_date").collect()
    assert first == again
    assert len(first) == market.ingest_daily_bars(spark, data_dir).count()
    # A month of small files becomes one; a file for every session would be hundreds.
    months = {(r["trade_date"].year, r["trade_date"].month) for r in first}
    assert len(glob.glob(out + "/bars/month=*/*.parquet")) <= 2 * len(months)
    assert spark.read.parquet(out + "/quarantine").filter(F.col("reason").isNull()).count() == 0


def test_order_history_append_adds_nothing_on_rerun(spark, data_dir):
    out = scratch_path(spark, "orders")
    a = market.record_transactions(spark, data_dir, out_dir=out).count()
    b = market.record_transactions(spark, data_dir, out_dir=out).count()
    assert a == b == market.record_transactions(spark, data_dir).count()
    assert spark.read.parquet(out + "/rejected").count() == market.order_rejections(spark, data_dir).count()


def test_tick_table_rerun_is_idempotent(spark, data_dir):
    out = scratch_path(spark, "ticks")
    a = market.ingest_trade_ticks(spark, data_dir, out_dir=out).count()
    b = market.ingest_trade_ticks(spark, data_dir, out_dir=out).count()
    assert a == b == market.ingest_trade_ticks(spark, data_dir).count()


def test_csv_exports_round_trip(spark, data_dir):
    out = scratch_path(spark, "holdings")
    written = portfolio.export_holdings(spark, data_dir, out_dir=out)
    text = spark.read.text(out).collect()
    assert text[0]["value"].startswith("portfolio_id,symbol,quantity,avg_price") or any(
        r["value"] == "portfolio_id,symbol,quantity,avg_price" for r in text
    )
    assert written.count() == portfolio.holdings_from_ledger(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/accounts.parquet").select("portfolio_id"), "portfolio_id", "left_semi"
    ).count()
    rep = scratch_path(spark, "report")
    market.feedback_report(spark, data_dir, out_dir=rep)
    assert spark.read.option("header", True).csv(rep).count() == 1


def test_bar_files_write_bars_and_drop_counts(spark, data_dir):
    out = scratch_path(spark, "barfiles")
    bars = market.ingest_bar_files(spark, data_dir, out_dir=out).count()
    counts = spark.read.parquet(out + "/dropped").agg(F.sum("kept"), F.sum("dropped")).first()
    assert counts[0] == bars and counts[1] > 0


def test_board_rerun_replaces_its_day(spark, data_dir):
    out = scratch_path(spark, "board")
    a = signals.signal_board(spark, data_dir, min_confidence=0.0, out_dir=out).count()
    b = signals.signal_board(spark, data_dir, min_confidence=0.0, out_dir=out).count()
    signals.signal_board(spark, data_dir, as_of=dt.date(2023, 6, 30), min_confidence=0.0, out_dir=out)
    assert a == b and spark.read.parquet(out).filter(F.col("as_of") == dt.date(2023, 12, 29)).count() == a
    assert spark.read.parquet(out).select("as_of").distinct().count() == 2
    # a rerun that makes no calls replaces the day's board with an empty one
    assert signals.signal_board(spark, data_dir, min_confidence=2.0, out_dir=out).count() == 0
    assert signals.signal_board(spark, data_dir, as_of=dt.date(2023, 6, 30), min_confidence=0.0, out_dir=out).count() > 0


def test_model_outputs(spark, data_dir):
    out = scratch_path(spark, "model")
    models.train_signal_model(spark, data_dir, out_dir=out)
    assert spark.read.json(out + "/metrics").count() == 2
    scored = scratch_path(spark, "scores")
    n = models.score_signals(spark, data_dir, out_dir=scored, version="1.0").count()
    hist = spark.read.parquet(scored + "/history")
    assert hist.count() == n and hist.filter(F.col("model_version") == "1.0").count() == n
    assert spark.read.json(scored + "/batch").count() == n
    reg = scratch_path(spark, "regression")
    models.price_regressor(spark, data_dir, out_dir=reg).count()
    m = spark.read.json(reg + "/metrics").first()
    assert m["rmse"] == m["rmse"] and abs(m["rmse"] ** 2 - m["mse"]) < 1e-6 * max(1.0, m["mse"])


def test_feature_table_writes(spark, data_dir):
    out = scratch_path(spark, "features")
    assert features.compact_features(spark, data_dir, out_dir=out).count() == spark.read.parquet(out).count()
    ind = scratch_path(spark, "indicators")
    assert signals.all_indicators(spark, data_dir, out_dir=ind).count() == market.ingest_daily_bars(spark, data_dir).count()


def test_holdings_and_validation_tables(spark, data_dir):
    out = scratch_path(spark, "held")
    assert portfolio.holdings_from_ledger(spark, data_dir, out_dir=out).count() == spark.read.parquet(out).count()
    val = scratch_path(spark, "validated")
    n = portfolio.validate_orders(spark, data_dir, out_dir=val).count()
    assert spark.read.parquet(val).select("accepted").distinct().count() == 2 and n > 0


def test_feedback_append_once(spark, data_dir):
    out = scratch_path(spark, "feedback")
    a = market.feedback_jsonl(spark, data_dir, out_dir=out).count()
    b = market.feedback_jsonl(spark, data_dir, out_dir=out).count()
    assert a == b == market.feedback_jsonl(spark, data_dir).count()


def test_later_landing_replaces_the_bar(spark):
    from equilens.sources.bars import upsert_daily_bars

    schema = "symbol string, ts timestamp, open double, high double, low double, close double, volume long, fetched_at timestamp"
    day1, day2 = dt.datetime(2023, 3, 1, 5, 0), dt.datetime(2023, 3, 2, 5, 0)
    first = spark.createDataFrame(
        [("AAA", day1, 10.0, 11.0, 9.0, 10.5, 100, dt.datetime(2023, 3, 1, 22, 0)),
         ("AAA", day2, 10.5, 12.0, 10.0, 11.5, 200, dt.datetime(2023, 3, 2, 22, 0))],
        schema,
    )
    out = scratch_path(spark, "upsert")
    upsert_daily_bars(spark, first, out, out + "/quarantine")
    # a revised landing of day 2 and a bad landing of day 1, both later
    later = spark.createDataFrame(
        [("AAA", day2, 10.5, 12.5, 10.0, 12.0, 250, dt.datetime(2023, 3, 5, 22, 0)),
         ("AAA", day1, 10.0, 9.0, 11.0, 10.5, 100, dt.datetime(2023, 3, 5, 22, 0))],
        schema,
    )
    table = {r["trade_date"]: r for r in upsert_daily_bars(spark, later, out, out + "/quarantine").collect()}
    assert table[dt.date(2023, 3, 2)]["close"] == 12.0 and table[dt.date(2023, 3, 2)]["volume"] == 250
    assert dt.date(2023, 3, 1) not in table  # its newest landing is invalid (high below low)
    again = {r["trade_date"]: r["close"] for r in upsert_daily_bars(spark, later, out, out + "/quarantine").collect()}
    assert again == {dt.date(2023, 3, 2): 12.0}
