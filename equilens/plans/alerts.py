"""Alert jobs: user rules against quotes and indicators, signal and risk alerts,
their union, summary and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.operators import alerts as al
from equilens.operators import market as mkt
from equilens.operators import portfolio as pf
from equilens.operators import signals as sig
from equilens.plans import portfolio as pplan
from equilens.plans.common import DEFAULT_AS_OF, STRIP_SQL, bars, indicators
from equilens.plans.market import LATEST_QUOTES_SQL
from equilens.plans.signals import LAST_CONFIDENCE_SQL
from equilens.session import read_table


def last_bar(df: DataFrame, fields: list[str]) -> DataFrame:
    """Each symbol's last row (by trade_date) restricted to ``fields``."""
    last = df.groupBy("symbol").agg(F.max_by(F.struct("trade_date", *fields), "trade_date").alias("_l"))
    return last.select("symbol", *[F.col(f"_l.{c}").alias(c) for c in ["trade_date", *fields]])


def price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Price-level and big-move alerts of active rules against the latest quotes."""
    return al.price_alerts(read_table(spark, root, "alert_rules"), mkt.latest_quotes(bars(spark, root)))


def last_signals(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's last bar: the three-factor call and the indicators rules read."""
    return last_bar(sig.confidence_signal(indicators(spark, root)), ["signal", "confidence", "rsi14", "volume_ratio"])


def signal_alerts(spark: SparkSession, root: str, threshold: float = 0.7, snapshot: DataFrame | None = None) -> DataFrame:
    """Confident BUY (success) and SELL (error) calls on each symbol's last bar."""
    return al.signal_alerts(snapshot if snapshot is not None else last_signals(spark, root), threshold)


def risk_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Concentrated positions, and held symbols in deep drawdown or volatile."""
    positions = pplan.position_values(spark, root, as_of)
    summary = pf.portfolio_summary(read_table(spark, root, "accounts"), positions)
    return pf.risk_alerts(positions, summary, bars(spark, root))


def indicator_alerts(spark: SparkSession, root: str, snapshot: DataFrame | None = None) -> DataFrame:
    """RSI-level and volume-spike rules against each symbol's last indicators."""
    snap = snapshot if snapshot is not None else last_bar(indicators(spark, root), ["rsi14", "volume_ratio"])
    return al.indicator_alerts(read_table(spark, root, "alert_rules"), snap)


def all_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every raised alert in one table (id, ts, type, symbol, message, severity, data)."""
    snapshot = last_signals(spark, root)
    return al.unified(
        price_alerts(spark, root),
        signal_alerts(spark, root, snapshot=snapshot),
        risk_alerts(spark, root, as_of),
        indicator_alerts(spark, root, snapshot=snapshot),
        as_of,
    )


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_summary(all_alerts(spark, root))


def alert_feed(spark: SparkSession, root: str, types: list[str] | None = None, severities: list[str] | None = None) -> DataFrame:
    """Alerts of the chosen types and severities, newest first."""
    return al.alert_feed(all_alerts(spark, root), types, severities, now=DEFAULT_AS_OF)


# SQL statements stating what the alert jobs return.
_ACTIVE_RULES = f"""
SELECT rule_id, user_id, upper({STRIP_SQL.format('symbol')}) AS symbol, kind, threshold
FROM alert_rules WHERE is_active AND threshold IS NOT NULL AND threshold <> 0
"""

PRICE_ALERTS_SQL = f"""
SELECT r.rule_id, r.user_id, r.symbol, r.kind,
  CASE WHEN r.kind = 'price_above' THEN 'success' WHEN r.kind = 'price_below' THEN 'warning'
       WHEN q.change_pct > 0 THEN 'success' ELSE 'error' END AS severity,
  q.price, r.threshold
FROM ({_ACTIVE_RULES}) r JOIN ({LATEST_QUOTES_SQL}) q ON q.symbol = r.symbol
WHERE (r.kind = 'price_above' AND q.price > r.threshold) OR (r.kind = 'price_below' AND q.price < r.threshold)
   OR (r.kind = 'move_pct' AND abs(q.change_pct) > r.threshold)
"""

SIGNAL_ALERTS_SQL = f"""
SELECT symbol, signal, confidence, CASE WHEN signal = 'BUY' THEN 'success' ELSE 'error' END AS severity
FROM ({LAST_CONFIDENCE_SQL}) WHERE signal IN ('BUY', 'SELL') AND confidence >= 0.7
"""

INDICATOR_ALERTS_SQL = f"""
SELECT r.rule_id, r.symbol, r.kind, CASE WHEN r.kind = 'volume_spike' THEN i.volume_ratio ELSE i.rsi14 END AS value, r.threshold
FROM ({_ACTIVE_RULES}) r JOIN ({LAST_CONFIDENCE_SQL}) i ON i.symbol = r.symbol
WHERE (r.kind = 'rsi_above' AND i.rsi14 > r.threshold) OR (r.kind = 'rsi_below' AND i.rsi14 < r.threshold)
   OR (r.kind = 'volume_spike' AND i.volume_ratio > r.threshold)
"""
