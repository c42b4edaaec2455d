"""Shared inputs of the batch jobs: validated bars and the indicator table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.columns import NY_TZ
from equilens.operators.indicators import all_indicators
from equilens.session import read_table
from equilens.sources.bars import ingest_daily_bars

# The last session of the daily calendar; jobs that report "today" default to it.
DEFAULT_AS_OF = dt.date(2023, 12, 29)


def bars(spark: SparkSession, root: str, until=None, since=None) -> DataFrame:
    """Validated daily bars (one per symbol and session) from the landed table.

    ``until`` / ``since`` (dates, inclusive) cut the sessions before ingest.
    They become bounds on the landed ``ts`` column, which the Parquet scan
    applies to row groups and any date layout of the files.  Dedup is per
    session, so cutting first changes nothing for the sessions kept.
    """
    raw = read_table(spark, root, "daily_bars")
    if until is not None:
        end = F.to_utc_timestamp(F.date_add(as_date(until).cast("date"), 1).cast("timestamp"), NY_TZ)
        raw = raw.filter(F.col("ts") < end)
    if since is not None:
        start = F.to_utc_timestamp(as_date(since).cast("date").cast("timestamp"), NY_TZ)
        raw = raw.filter(F.col("ts") >= start)
    return ingest_daily_bars(raw)


def indicators(spark: SparkSession, root: str, extra_sma=(), until=None) -> DataFrame:
    """The indicator table; with ``until`` only sessions up to that date are
    read (indicators look back only, so earlier values are unchanged)."""
    return all_indicators(bars(spark, root, until=until), extra_sma=extra_sma)


def as_date(value) -> F.Column:
    return F.lit(value).cast("date") if not isinstance(value, F.Column) else value


def last_date(df: DataFrame, col: str = "trade_date") -> F.Column:
    """A scalar subquery for the newest date in ``df`` (evaluated once, no collect)."""
    return df.agg(F.max(col).alias("_m"))


# SQL twin of the validated bar table (one row per symbol and New York session),
# used as the first step of the SQL statements that check the bar jobs.
VALID_BARS_SQL = """
SELECT symbol, trade_date, open, high, low, close, volume
FROM (
  SELECT symbol, CAST(timezone('America/New_York', ts) AS DATE) AS trade_date,
         open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol, CAST(timezone('America/New_York', ts) AS DATE)
                            ORDER BY fetched_at DESC) AS rn
  FROM daily_bars
) landed
WHERE rn = 1 AND close IS NOT NULL AND close > 0 AND high IS NOT NULL AND low IS NOT NULL
  AND high >= low AND (open IS NULL OR open > 0)
"""

# SQL twin of the indicator table: exponential averages by a recursive walk over
# each symbol's bars, everything else as guarded row windows.
INDICATORS_SQL = f"""
WITH RECURSIVE b AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM ({VALID_BARS_SQL})
),
ema AS (
  SELECT symbol, rn, close AS ema12, close AS ema26, 0.0::DOUBLE AS macd_signal FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn,
         (2.0 / 13) * b.close + (1 - 2.0 / 13) * ema.ema12,
         (2.0 / 27) * b.close + (1 - 2.0 / 27) * ema.ema26,
         (2.0 / 10) * (((2.0 / 13) * b.close + (1 - 2.0 / 13) * ema.ema12)
                       - ((2.0 / 27) * b.close + (1 - 2.0 / 27) * ema.ema26))
           + (1 - 2.0 / 10) * ema.macd_signal
  FROM ema JOIN b ON b.symbol = ema.symbol AND b.rn = ema.rn + 1
),
s1 AS (
  SELECT b.*, lag(close) OVER w AS prev_close
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
s2 AS (
  SELECT *,
    close / NULLIF(prev_close, 0) - 1 AS ret,
    greatest(coalesce(close - prev_close, 0), 0) AS gain,
    greatest(-coalesce(close - prev_close, 0), 0) AS loss,
    greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS tr,
    coalesce(sign(close - prev_close) * volume, 0) AS obv_step,
    volume * (high + low + close) / 3.0 AS tp_v
  FROM s1
),
s3 AS (
  SELECT *,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma10,
    CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS sma30,
    CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma200,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS std20,
    CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS g14,
    CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS l14,
    CASE WHEN count(low) OVER w14 = 14 THEN min(low) OVER w14 END AS low14,
    CASE WHEN count(high) OVER w14 = 14 THEN max(high) OVER w14 END AS high14,
    CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr14,
    sum(obv_step) OVER wc AS obv,
    sum(tp_v) OVER wc / NULLIF(sum(volume) OVER wc, 0) AS vwap,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS vol20,
    CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS volatility20
  FROM s2
  WINDOW w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         wc AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
s4 AS (
  SELECT *,
    CASE WHEN g14 IS NULL OR l14 IS NULL THEN NULL
         WHEN l14 = 0 AND g14 > 0 THEN 100.0
         WHEN l14 = 0 AND g14 = 0 THEN NULL
         ELSE 100 - 100 / (1 + g14 / l14) END AS rsi14,
    sma20 + 2 * std20 AS bb_upper,
    sma20 - 2 * std20 AS bb_lower,
    100 * (close - low14) / NULLIF(high14 - low14, 0) AS stoch_k,
    volume / NULLIF(vol20, 0) AS volume_ratio,
    100 * (close - sma20) / NULLIF(sma20, 0) AS price_vs_sma20,
    100 * (close - sma50) / NULLIF(sma50, 0) AS price_vs_sma50
  FROM s3
),
s5 AS (
  SELECT *,
    bb_upper - bb_lower AS bb_width,
    (close - bb_lower) / NULLIF(bb_upper - bb_lower, 0) AS bb_position_raw,
    CASE WHEN count(stoch_k) OVER w3 = 3 THEN avg(stoch_k) OVER w3 END AS stoch_d
  FROM s4
  WINDOW w3 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT s5.symbol, s5.trade_date, s5.open, s5.high, s5.low, s5.close, s5.volume, s5.prev_close, s5.ret,
  sma20, sma50, sma10, sma30, sma200, ema.ema12, ema.ema26, rsi14,
  ema.ema12 - ema.ema26 AS macd, ema.macd_signal, (ema.ema12 - ema.ema26) - ema.macd_signal AS macd_hist,
  bb_upper, bb_lower, bb_width,
  CASE WHEN bb_position_raw IS NULL THEN NULL ELSE least(greatest(bb_position_raw, 0), 1) END AS bb_position,
  bb_position_raw, stoch_k, stoch_d, atr14, obv, vwap, volume_ratio, price_vs_sma20, price_vs_sma50, volatility20,
  high - low AS hl_spread, close - open AS oc_spread
FROM s5 JOIN ema ON ema.symbol = s5.symbol AND ema.rn = s5.rn
"""


# SQL expression template removing leading and trailing white space, Unicode spaces included.
STRIP_SQL = (
    "regexp_replace({}, '^[\\s\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200B}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{FEFF}}]+"
    "|[\\s\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200B}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{FEFF}}]+$', '', 'g')"
)
