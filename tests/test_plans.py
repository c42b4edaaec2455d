"""Physical plan shapes: one exchange per bar series, no row-at-a-time Python,
filters and bounds reaching the scan."""

from equilens.plans import common, market, signals, watchlists


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_use_one_exchange_and_one_arrow_pass(spark, data_dir):
    plan = _plan(common.indicators(spark, data_dir))
    assert plan.count("Exchange hashpartitioning(symbol") == 1
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_board_bounds_the_bar_scan(spark, data_dir):
    plan = _plan(signals.board_rows(spark, data_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "daily_bars" in line]
    assert scan and all("LessThan(ts" in line for line in scan)


def test_snapshots_need_no_second_exchange(spark, data_dir):
    plan = _plan(market.latest_quotes(spark, data_dir))
    assert plan.count("Exchange") == 1


def test_candidates_use_no_cross_join(spark, data_dir):
    plan = _plan(watchlists.watchlist_candidates(spark, data_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
