"""Batch jobs over the order ledger and the portfolio store.

Orders are normalised once (``record_transactions``); holdings and order
validation are replays of that table; valuations, summaries, allocation,
health, limits and reports are joins and aggregates keyed by portfolio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equilens.operators import folds, history
from equilens.operators import portfolio as pf
from equilens.operators.reports import format_report_columns as format_columns
from equilens.plans.common import DEFAULT_AS_OF, bars
from equilens.session import read_table, scratch_path
from equilens.sources import feeds, sinks


def orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid, deduplicated, normalised orders with their trade and record times."""
    return feeds.record_transactions(read_table(spark, root, "ledger_txns"), keep_time=True)


def holdings(spark: SparkSession, root: str) -> DataFrame:
    """Current quantity and average cost per (portfolio, symbol), replayed in
    trade-time order."""
    return folds.replay_holdings(orders(spark, root))


def holdings_from_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The current holdings, written as a table to ``out_dir`` (default: a new folder)."""
    return sinks.written(holdings(spark, root), out_dir or scratch_path(spark, "holdings"))


def validate_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accept or reject every order against the portfolio's cash and holdings;
    both kinds are written apart to ``out_dir`` (default: a new folder)."""
    checked = folds.validate_orders(orders(spark, root), read_table(spark, root, "accounts"))
    return sinks.written(checked, out_dir or scratch_path(spark, "checked-orders"), ["accepted"])


def position_values(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Value, cost basis, gain and day change of every position at ``as_of``."""
    return pf.position_values(holdings(spark, root), bars(spark, root, until=as_of), as_of)


def portfolio_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.portfolio_summary(read_table(spark, root, "accounts"), position_values(spark, root, as_of))


def allocation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.allocation(
        read_table(spark, root, "accounts"), position_values(spark, root, as_of), read_table(spark, root, "listings")
    )


def portfolio_health(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.portfolio_health(portfolio_summary(spark, root, as_of))


def ranked_holdings(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.ranked_holdings(position_values(spark, root, as_of))


def current_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return pf.current_portfolios(read_table(spark, root, "accounts"))


def recent_transactions(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    return pf.recent_transactions(read_table(spark, root, "ledger_txns"), limit)


def risk_limit_breaches(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    positions = position_values(spark, root, as_of)
    summary = pf.portfolio_summary(read_table(spark, root, "accounts"), positions)
    return pf.risk_limit_breaches(current_portfolios(spark, root), positions, summary)


def benchmark_comparison(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, benchmark: str = "BMXA", since=None) -> DataFrame:
    """Compounded return of each portfolio's current book and of a benchmark fund
    since the first session, or ``since``, with alpha as their difference."""
    return pf.benchmark_comparison(holdings(spark, root), bars(spark, root), as_of, benchmark, since)


def portfolio_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, benchmark: str = "BMXA", since=None) -> DataFrame:
    """Sharpe, volatility, maximum drawdown and beta of each portfolio's book."""
    return pf.portfolio_risk(holdings(spark, root), bars(spark, root), as_of, benchmark, since)


def rebalance_suggestions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, targets: DataFrame | None = None) -> DataFrame:
    """Reduce / increase / add suggestions against target weights (equal weights
    over the held positions unless a target table is given)."""
    return pf.rebalance_suggestions(position_values(spark, root, as_of), targets)


def format_report_columns(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return format_columns(position_values(spark, root, as_of))


def export_holdings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Holdings of the portfolios in ``accounts`` as CSV files with a header.

    Returns the rows read back from the written files (without ``out_dir`` a
    fresh folder under the session's shared checkpoint folder is used).
    """
    accounts = read_table(spark, root, "accounts").select("portfolio_id")
    held = holdings(spark, root).join(accounts, "portfolio_id", "left_semi")
    return sinks.write_csv(held, out_dir or scratch_path(spark, "holdings-csv"))


def portfolio_history(spark: SparkSession, root: str) -> DataFrame:
    """Value of every portfolio on every session, as it was held that day."""
    accounts = read_table(spark, root, "accounts")
    return history.portfolio_history(folds.replay_accounts(orders(spark, root), accounts), accounts, bars(spark, root))


def risk_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a portfolio broke the volatility or drawdown limit of its
    risk profile, with the worst value."""
    return history.risk_episodes(portfolio_history(spark, root), read_table(spark, root, "accounts"))


def annual_statements(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's purchases, sales, realised gains, dividends and commissions by year."""
    trades = folds.replay_trades(orders(spark, root))
    return history.annual_statements(trades, read_table(spark, root, "dividend_events"), read_table(spark, root, "accounts"))


# SQL statements stating what the lookup jobs return.
CURRENT_PORTFOLIOS_SQL = """
SELECT user_id, portfolio_id, cash, initial_capital, risk_tolerance, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, portfolio_id DESC) AS rn
  FROM accounts WHERE is_active
) WHERE rn = 1
"""

RECENT_TRANSACTIONS_SQL = """
SELECT portfolio_id, CAST(rank AS INTEGER) AS rank, txn_id, symbol, side, quantity, price, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY ts DESC, txn_id DESC) AS rank
  FROM (SELECT DISTINCT * FROM ledger_txns)
) WHERE rank <= 50
"""


# Position values given a holdings table ``holdings`` (portfolio_id, symbol,
# quantity, avg_price): the valuation step stated in SQL.
POSITION_VALUES_FROM_HOLDINGS_SQL = """
WITH b AS (
  SELECT symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev,
    row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS k
  FROM valid_bars WHERE trade_date <= DATE '2023-12-29'
),
px AS (SELECT symbol, close, prev FROM b WHERE k = 1)
SELECT h.portfolio_id, h.symbol, h.quantity, coalesce(px.close, h.avg_price) AS price,
  h.quantity * coalesce(px.close, h.avg_price) AS value, h.quantity * h.avg_price AS cost_basis,
  h.quantity * coalesce(px.close, h.avg_price) - h.quantity * h.avg_price AS gain,
  CASE WHEN h.quantity * h.avg_price > 0
       THEN 100 * (h.quantity * coalesce(px.close, h.avg_price) - h.quantity * h.avg_price) / (h.quantity * h.avg_price) ELSE 0.0 END AS gain_pct,
  CASE WHEN px.close IS NOT NULL AND px.prev IS NOT NULL THEN h.quantity * (px.close - px.prev) ELSE 0.0 END AS day_change
FROM holdings h LEFT JOIN px ON px.symbol = h.symbol
"""
