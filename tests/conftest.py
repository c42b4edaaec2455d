"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection holding the same tables as views (for the SQL twins)."""

import os

import duckdb
import pytest

from equilens.session import build_session

TABLES = [
    "listings", "daily_bars", "trade_ticks", "company_facts", "news_items", "accounts", "ledger_txns",
    "watch_events", "alert_rules", "dividend_events", "feedback_lines", "bar_files",
]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
