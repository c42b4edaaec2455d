"""Alert counts and portfolio-risk alerts on small cases worked out by hand."""

import datetime as dt

from equilens.operators import portfolio


def test_risk_alerts_of_one_portfolio(spark):
    positions = spark.createDataFrame([(1, "BIG", 50.0), (1, "FALLEN", 10.0), (1, "NEW", 10.0), (2, "FALLEN", 5.0)], "portfolio_id long, symbol string, value double")
    summary = spark.createDataFrame([(1, 100.0)], "portfolio_id long, total_value double")
    # Made-up prices: BIG stays flat, FALLEN loses a fifth on its last day, NEW has no bars.
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    bars = [(s, d, 80.0 if s == "FALLEN" and d == days[-1] else 100.0) for s in ("BIG", "FALLEN") for d in days]
    got = portfolio.risk_alerts(positions, summary, spark.createDataFrame(bars, "symbol string, trade_date date, close double"))
    found = {(r["portfolio_id"], r["symbol"], r["kind"]): (r["severity"], round(r["measure"], 6)) for r in got.collect()}
    assert found[1, "BIG", "concentration"] == ("warning", 50.0)
    assert found[1, "FALLEN", "drawdown"] == found[2, "FALLEN", "drawdown"] == ("error", -20.0)
    assert {k for k in found if k[2] != "volatility"} == {(1, "BIG", "concentration"), (1, "FALLEN", "drawdown"), (2, "FALLEN", "drawdown")}
