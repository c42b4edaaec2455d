"""Each batch job against the SQL statement that states its result, at sf0.01."""

import pytest
from compare import assert_same
from equilens.plans import market as mp
from equilens.plans import portfolio as pp
from equilens.plans import signals as sp

CASES = [
    ("returns", sp.returns, sp.RETURNS_SQL, ["symbol", "trade_date"]),
    ("pivot_points", sp.pivot_points, sp.PIVOT_POINTS_SQL, ["symbol", "trade_date"]),
    ("fibonacci_levels", sp.fibonacci_levels, sp.FIBONACCI_LEVELS_SQL, ["symbol", "ratio"]),
    ("all_indicators", sp.all_indicators, sp.ALL_INDICATORS_SQL, ["symbol", "trade_date"]),
    ("indicator_status", sp.indicator_status, sp.INDICATOR_STATUS_SQL, ["symbol", "trade_date"]),
    ("vote_signal", sp.vote_signal, sp.VOTE_SIGNAL_SQL, ["symbol", "trade_date"]),
    ("confidence_signal", sp.confidence_signal, sp.CONFIDENCE_SIGNAL_SQL, ["symbol", "trade_date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, duck, name, job, sql, key):
    got = job(spark, data_dir).toPandas()
    want = duck.sql(sql).df()
    assert_same(got, want[list(got.columns)], key)


def test_position_values_match_sql_given_holdings(spark, data_dir, duck):
    from equilens.plans.common import VALID_BARS_SQL

    held = pp.holdings_from_ledger(spark, data_dir).toPandas()
    duck.register("holdings", held)
    duck.execute(f"CREATE OR REPLACE VIEW valid_bars AS {VALID_BARS_SQL}")
    want = duck.sql(pp.POSITION_VALUES_FROM_HOLDINGS_SQL).df()
    got = pp.position_values(spark, data_dir).toPandas()
    assert_same(got, want[list(got.columns)], ["portfolio_id", "symbol"])


def test_monthly_resample_matches_sql(spark, data_dir, duck):
    got = mp.resample_bars(spark, data_dir, unit="month").toPandas()
    sql = f"SELECT * FROM ({mp.RESAMPLE_BARS_SQL}) WHERE unit = 'month'"
    want = duck.sql(sql).df()
    assert_same(got, want[list(got.columns)], ["symbol", "period_start"])
