"""Hand cases for parsers, portfolio history, sector pairs and the forest grid."""

import datetime as dt

import pytest

from equilens.operators import market, portfolio
from equilens.sources import bars, feeds


def test_only_whole_json_objects_are_kept(spark):
    # Made-up lines: text after the object, two objects, single quotes, a list.
    lines = ['{"clarity": 3}', '{"a":1} xyz', '{"a":1} {"b":2}', '{"a":1}, {"b":2}', "{'a': 1}", "[1]", None]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, raw string")
    assert [(r["line_id"], r["clarity"]) for r in feeds.feedback_jsonl(df).collect()] == [(0, 3)]


def test_cells_with_letters_are_not_numbers(spark):
    lines = ["Date,Open,High,Low,Close,Volume", "2024-01-02,12d,1e1,.5,7.,8"]
    df = spark.createDataFrame([("ABCDE_real.csv", n, t) for n, t in enumerate(lines, 1)], "file_name string, line_no int, raw_line string")
    row = bars.ingest_bar_files(df).first()
    assert (row["open"], row["high"], row["low"], row["close"], row["volume"]) == (None, 10.0, 0.5, 7.0, 8)


def test_missing_bar_keeps_the_last_close(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
    closes = [("AAAAA", d, 10.0) for d in days] + [("BBBBB", d, c) for d, c in zip(days, (None, 20.0, None, 30.0), strict=True) if c]
    table = spark.createDataFrame(closes, "symbol string, trade_date date, close double")
    held = spark.createDataFrame([(1, "AAAAA", 1.0, 9.0), (1, "BBBBB", 2.0, 9.0), (2, "AAAAA", 1.0, 9.0), (2, "CCCCC", 2.0, 4.0)], "portfolio_id long, symbol string, quantity double, avg_price double")
    history = portfolio.holdings_history(held, table, dt.date(2024, 1, 5)).collect()
    assert {r["trade_date"].day: r["value"] for r in history if r["portfolio_id"] == 1} == {3: 50.0, 4: 50.0, 5: 70.0}
    # A symbol that never had a bar counts at its average cost.
    assert {r["trade_date"].day: r["value"] for r in history if r["portfolio_id"] == 2} == dict.fromkeys((2, 3, 4, 5), 18.0)


def test_sectors_without_a_shared_date_are_a_pair(spark):
    rows = [("AAAAA", dt.date(2024, 1, d), 10.0 + d) for d in (2, 3, 4)] + [("BBBBB", dt.date(2024, 2, d), 20.0 + d) for d in (5, 6, 7)]
    table = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    names = spark.createDataFrame([("AAAAA", "one"), ("BBBBB", "two")], "symbol string, sector string")
    got = {(r["sector_a"], r["sector_b"]): (r["correlation"], r["days"]) for r in market.sector_correlations(table, names, dt.date(2024, 2, 7)).collect()}
    assert got["one", "two"] == got["two", "one"] == (None, 0)
