"""Daily values of portfolios: right over gaps, and multiplied by the sessions only where they are summed."""

from datetime import date

import pytest

from equilens.operators import history
from equilens.operators.portfolio import holdings_history

DAYS = [date(2023, 1, d) for d in (2, 3, 4, 5)]


@pytest.fixture(scope="module")
def bars(spark):
    rows = [("AAA", DAYS[0], 10.0), ("AAA", DAYS[2], 12.0), ("BBB", DAYS[1], 5.0), ("BBB", DAYS[3], 7.0)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


@pytest.fixture(scope="module")
def book(spark, bars):
    held = [(1, "AAA", 2.0, 9.0), (1, "BBB", 1.0, 4.0), (2, "AAA", 1.0, 9.0), (2, "NEW", 3.0, 2.0)]
    return holdings_history(spark.createDataFrame(held, "portfolio_id long, symbol string, quantity double, avg_price double"), bars, DAYS[-1])


@pytest.fixture(scope="module")
def past(spark, bars):
    orders = [(1, "BBB", "2023-01-02 15:00:00", 1, 90.0, 2.0, 5.0), (1, "AAA", "2023-01-04 15:00:00", 2, 80.0, 1.0, 10.0), (1, "BBB", "2023-01-05 15:00:00", 3, 94.0, 0.0, 0.0)]
    table = spark.createDataFrame(orders, "portfolio_id long, symbol string, ts string, txn_id long, cash_after double, held_after double, avg_after double")
    accounts = spark.createDataFrame([(1,)], "portfolio_id long")
    return history.portfolio_history(table.selectExpr("*", "true as accepted").withColumn("ts", table.ts.cast("timestamp")), accounts, bars)


def test_a_book_keeps_its_last_closes(book):
    got = {(r["portfolio_id"], r["trade_date"]): r["value"] for r in book.collect()}
    assert got == {
        (1, DAYS[1]): 25.0, (1, DAYS[2]): 29.0, (1, DAYS[3]): 31.0,
        (2, DAYS[0]): 16.0, (2, DAYS[1]): 16.0, (2, DAYS[2]): 18.0, (2, DAYS[3]): 18.0,
    }


def test_positions_before_their_first_close_count_at_cost(past):
    got = [(r["trade_date"], r["cash"], r["positions_value"]) for r in past.orderBy("trade_date").collect()]
    assert got == [(DAYS[0], 90.0, 10.0), (DAYS[1], 90.0, 10.0), (DAYS[2], 80.0, 22.0), (DAYS[3], 94.0, 12.0)]


@pytest.mark.parametrize("name", ["book", "past"])
def test_rows_per_session_are_not_dealt_out_again(request, name):
    plan = request.getfixturevalue(name)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan[: plan.index("Generate explode" if name == "past" else "Generate posexplode")]
