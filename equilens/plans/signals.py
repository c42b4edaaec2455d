"""Batch jobs over the indicator table: indicators, signals, patterns, the board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import annualised_pct
from equilens.operators import indicators as ind_ops
from equilens.operators import outcomes
from equilens.operators import signals as sig
from equilens.plans.common import DEFAULT_AS_OF, INDICATORS_SQL, VALID_BARS_SQL, as_date, bars, indicators
from equilens.session import read_table, scratch_path
from equilens.sources import sinks

KEY = ["symbol", "trade_date"]


def returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple and log return of every bar against the previous session."""
    return ind_ops.with_returns(bars(spark, root)).select(*KEY, "ret", "log_ret")


def all_indicators(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The standard indicator set for every bar, written as a table to ``out_dir``
    (default: a new folder)."""
    df = indicators(spark, root).select(*KEY, *ind_ops.INDICATOR_COLUMNS)
    return sinks.written(df, out_dir or scratch_path(spark, "indicators"))


def pivot_points(spark: SparkSession, root: str) -> DataFrame:
    return ind_ops.pivot_points(bars(spark, root))


def fibonacci_levels(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return ind_ops.fibonacci_levels(bars(spark, root, until=end, since=start), start, end)


def indicator_status(spark: SparkSession, root: str) -> DataFrame:
    return sig.indicator_status(indicators(spark, root)).select(
        *KEY, "rsi_status", "macd_status", "band_status", "volume_status"
    )


def vote_signal(spark: SparkSession, root: str) -> DataFrame:
    return sig.vote_signal(indicators(spark, root)).select(*KEY, "score", "direction", "strength")


def confidence_signal(spark: SparkSession, root: str) -> DataFrame:
    return sig.confidence_signal(indicators(spark, root)).select(*KEY, "signal", "score", "confidence")


def factor_signal(spark: SparkSession, root: str) -> DataFrame:
    return sig.factor_signal(indicators(spark, root)).select(*KEY, "signal", "confidence", "buy_votes", "sell_votes")


def chart_patterns(spark: SparkSession, root: str) -> DataFrame:
    return sig.chart_patterns(indicators(spark, root, extra_sma=(200,))).select(
        *KEY, "golden_cross", "death_cross", "bullish_divergence", "bearish_divergence", "breakout", "breakdown"
    )


def strategy_signals(spark: SparkSession, root: str) -> DataFrame:
    return sig.strategy_signals_long(indicators(spark, root, extra_sma=(10, 30))).select(*KEY, "strategy", "signal")


def call_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every past buy or sell call of the confidence signal, followed to its stop or
    target, with the share of earlier calls that had succeeded by then."""
    return outcomes.call_outcomes(sig.confidence_signal(indicators(spark, root)))


def tier_order() -> F.Column:
    return F.when(F.col("tier") == "Strong", 0).when(F.col("tier") == "Moderate", 1).otherwise(2)


def board_rows(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    min_confidence: float = 0.70,
    side: str = "all",
    min_bars: int = 60,
    with_context: bool = False,
) -> DataFrame:
    """The signal board: latest confident call per qualifying symbol.

    A symbol qualifies with ``min_bars`` bars in the three months ending
    ``as_of``.  Indicators use the whole history up to each bar; the board
    reads the last bar on or before ``as_of``.
    """
    if side not in ("all", "buy", "sell"):
        raise ValueError("side must be all, buy or sell")
    day = as_date(as_of)
    ind = sig.confidence_signal(indicators(spark, root, until=as_of)).filter(F.col("trade_date") <= day)
    window_start = F.add_months(day, -3)
    in_window = F.col("trade_date") >= window_start
    per_symbol = ind.groupBy("symbol").agg(
        F.count_if(in_window).alias("_bars"),
        F.stddev_samp(F.when(in_window, F.col("ret"))).alias("_std"),
        F.max_by(
            F.struct("trade_date", "signal", "confidence", "close", "rsi14", "macd", "volume_ratio", "price_vs_sma20"),
            "trade_date",
        ).alias("_last"),
    )
    board = per_symbol.filter(F.col("_bars") >= min_bars).select(
        "symbol",
        F.col("_last.trade_date").alias("trade_date"),
        F.col("_last.signal").alias("signal"),
        F.col("_last.confidence").alias("confidence"),
        F.col("_last.close").alias("close"),
        annualised_pct(F.col("_std")).alias("volatility_pct"),
        *[F.col(f"_last.{c}").alias(c) for c in BOARD_CONTEXT],
    )
    board = board.filter(F.col("confidence") >= min_confidence)
    if side == "buy":
        board = board.filter(F.col("signal") == "BUY")
    elif side == "sell":
        board = board.filter(F.col("signal") == "SELL")
    listings = read_table(spark, root, "listings").select("symbol", "sector")
    board = board.join(listings, "symbol", "left")
    board = board.withColumns(
        {
            "tier": F.when(F.col("confidence") >= 0.85, "Strong").when(F.col("confidence") >= 0.75, "Moderate").otherwise("Weak"),
            "risk": sig.volatility_risk(F.col("volatility_pct")),
            **sig.trade_levels(F.col("signal"), F.col("close")),
        }
    )
    rank = F.row_number().over(Window.orderBy(tier_order(), F.col("confidence").desc(), F.col("symbol")))
    board = board.withColumn("rank", rank.cast("int"))
    published = board.select(*BOARD_COLUMNS)
    return board.select(*BOARD_COLUMNS, *BOARD_CONTEXT) if with_context else published


BOARD_COLUMNS = [
    "symbol", "sector", "trade_date", "signal", "confidence", "tier", "close",
    "volatility_pct", "risk", "entry", "stop", "target", "rank",
]
# Indicator values of the board's bar, kept for explanations.
BOARD_CONTEXT = ["rsi14", "macd", "volume_ratio", "price_vs_sma20"]


def signal_board(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    min_confidence: float = 0.70,
    side: str = "all",
    out_dir: str | None = None,
) -> DataFrame:
    """Today's buy and sell board, written to ``out_dir`` (default: a new folder)
    partitioned by ``as_of``, so a rerun for the same day replaces that day only."""
    board = board_rows(spark, root, as_of, min_confidence, side)
    out_dir = out_dir or scratch_path(spark, "board")
    stamped = board.withColumn("as_of", as_date(as_of)).checkpoint()
    if stamped.isEmpty():
        # A day without calls still replaces that day's earlier board: one
        # marker row with no symbol, which readers drop.
        stamped = spark.createDataFrame([], board.schema).unionByName(
            spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in board.schema.fields])
        ).withColumn("as_of", as_date(as_of))
    sinks.write_table(stamped, out_dir, ["as_of"])
    return spark.read.parquet(out_dir).filter((F.col("as_of") == as_date(as_of)) & F.col("symbol").isNotNull()).drop("as_of")


def _json_number(c: F.Column) -> F.Column:
    """A number as JSON text the way the request key spells it (NULL as null)."""
    return F.coalesce(F.round(c, 2).cast("string"), F.lit("null"))


def request_key_text(symbol: F.Column, signal: F.Column, confidence: F.Column, rsi: F.Column, macd: F.Column, volume_ratio: F.Column) -> F.Column:
    """JSON text with sorted keys of the signal's identity: confidence and the
    three indicators at 2 decimals, signal and symbol."""
    return F.concat(
        F.lit('{"confidence": '), _json_number(confidence),
        F.lit(', "indicators": {"macd": '), _json_number(macd),
        F.lit(', "rsi": '), _json_number(rsi),
        F.lit(', "volume_ratio": '), _json_number(volume_ratio),
        F.lit('}, "signal": "'), signal, F.lit('", "symbol": "'), symbol, F.lit('"}'),
    )


def explanation_requests(spark: SparkSession, root: str, replies: DataFrame | None = None, min_reply: int = 50) -> DataFrame:
    """One explanation request per distinct board signal, keyed by the MD5 of
    its JSON identity.  With a reply table (key, reply) each request gets an
    ``explanation``: the reply when it is longer than ``min_reply``
    characters, else the template explanation of ``explain_signals``."""
    board = board_rows(spark, root, with_context=True)
    text = request_key_text(F.col("symbol"), F.col("signal"), F.col("confidence"), F.col("rsi14"), F.col("macd"), F.col("volume_ratio"))
    req = board.select(F.md5(text).alias("key"), "symbol", "signal", "confidence").dropDuplicates(["key"])
    if replies is None:
        return req
    usable = replies.filter(F.length("reply") > min_reply).select("key", "reply")
    template = explain_signals(spark, root).select("symbol", F.col("explanation").alias("_template"))
    return req.join(usable, "key", "left").join(template, "symbol", "left").select(
        "key", "symbol", "signal", "confidence", F.coalesce("reply", "_template").alias("explanation")
    )


def explain_signals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A plain-language note per symbol's latest call: RSI zone, MACD sign,
    distance from the 20-day average, volume, risk and price levels."""
    board = board_rows(spark, root, as_of, min_confidence=0.0, with_context=True)
    c = F.col
    strong = c("confidence") > 0.7
    risk = F.when(c("confidence") > 0.75, "Low").when(c("confidence") > 0.6, "Medium").otherwise("High")
    rsi = (
        F.when(c("rsi14").isNull(), F.lit("RSI is not available yet"))
        .when(c("rsi14") < 30, F.format_string("RSI %.1f is in oversold territory", c("rsi14")))
        .when(c("rsi14") > 70, F.format_string("RSI %.1f is in overbought territory", c("rsi14")))
        .otherwise(F.format_string("RSI %.1f is neutral", c("rsi14")))
    )
    macd = F.when(c("macd") > 0, "MACD is positive, pointing to upward momentum").otherwise("MACD is negative, pointing to downward momentum")
    sma = F.when(c("price_vs_sma20").isNull(), F.lit("the 20-day average is not available yet")).otherwise(
        F.format_string("the price is %+.1f%% from its 20-day average", c("price_vs_sma20"))
    )
    volume = F.when(c("volume_ratio") > 1.5, "volume is well above average").when(c("volume_ratio") < 0.7, "volume is light").otherwise("volume is normal")
    close = c("close")
    levels = (
        F.when(c("signal") == "BUY", F.format_string("entry near %.2f, stop %.2f, target %.2f", close * 0.995, close * 0.95, close * 1.08))
        .when(c("signal") == "SELL", F.format_string("exit near %.2f", close * 1.005))
        .otherwise(F.format_string("support %.2f, resistance %.2f, trading range %.2f to %.2f", close * 0.97, close * 1.03, close * 0.98, close * 1.02))
    )
    lead = (
        F.when((c("signal") == "BUY") & strong, "A strong buy")
        .when(c("signal") == "BUY", "A tentative buy")
        .when((c("signal") == "SELL") & strong, "A strong sell")
        .when(c("signal") == "SELL", "A tentative sell")
        .otherwise("Hold")
    )
    text = F.concat(
        lead, F.format_string(" at %.0f%% confidence: ", 100 * c("confidence")), rsi, F.lit("; "), macd, F.lit("; "), sma,
        F.lit("; "), volume, F.lit(". Risk is "), F.lower(risk), F.lit("; "), levels, F.lit("."),
    )
    return board.select("symbol", "trade_date", "signal", "confidence", risk.alias("risk_level"), text.alias("explanation"))


def signal_breadth(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_confidence: float = 0.70, side: str = "all") -> DataFrame:
    """Buys, sells, strong calls, mean confidence and overall tone of the board."""
    board = board_rows(spark, root, as_of, min_confidence, side)
    agg = board.agg(
        F.count_if(F.col("signal") == "BUY").alias("buys"),
        F.count_if(F.col("signal") == "SELL").alias("sells"),
        F.count_if(F.col("tier") == "Strong").alias("strong"),
        F.avg("confidence").alias("avg_confidence"),
    )
    tone = F.when(F.col("buys") > F.col("sells"), "bullish").when(F.col("sells") > F.col("buys"), "bearish").otherwise("neutral")
    return agg.withColumn("tone", tone)



# SQL statements stating what the jobs above return, over the landed tables.

RETURNS_SQL = f"""
SELECT symbol, trade_date,
  close / NULLIF(lag(close) OVER w, 0) - 1 AS ret,
  ln(close / NULLIF(lag(close) OVER w, 0)) AS log_ret
FROM ({VALID_BARS_SQL}) b
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""

PIVOT_POINTS_SQL = f"""
SELECT symbol, trade_date, p AS pivot, 2 * p - low AS r1, p + (high - low) AS r2, 2 * p - low + (high - low) AS r3,
  2 * p - high AS s1, p - (high - low) AS s2, 2 * p - high - (high - low) AS s3
FROM (SELECT *, (high + low + close) / 3.0 AS p FROM ({VALID_BARS_SQL}))
"""

FIBONACCI_LEVELS_SQL = f"""
SELECT symbol, r AS ratio, hi - r * (hi - lo) AS level
FROM (SELECT symbol, max(high) AS hi, min(low) AS lo FROM ({VALID_BARS_SQL}) GROUP BY symbol)
CROSS JOIN (SELECT unnest([0.0, 0.236, 0.382, 0.5, 0.618, 0.786, 1.0]) AS r)
"""

ALL_INDICATORS_SQL = f"""
SELECT symbol, trade_date, sma20, sma50, ema12, ema26, rsi14, macd, macd_signal, macd_hist, bb_upper, bb_lower,
  bb_width, bb_position, stoch_k, stoch_d, atr14, obv, vwap, volume_ratio, price_vs_sma20, price_vs_sma50,
  volatility20, hl_spread, oc_spread
FROM ({INDICATORS_SQL})
"""

INDICATOR_STATUS_SQL = f"""
SELECT symbol, trade_date,
  CASE WHEN rsi14 > 70 THEN 'overbought' WHEN rsi14 < 30 THEN 'oversold' WHEN rsi14 IS NOT NULL THEN 'neutral' END AS rsi_status,
  CASE WHEN macd IS NULL OR macd_signal IS NULL THEN NULL WHEN macd > macd_signal THEN 'bullish' ELSE 'bearish' END AS macd_status,
  CASE WHEN (CASE WHEN bb_width = 0 THEN 0.5 ELSE bb_position END) > 0.8 THEN 'upper'
       WHEN (CASE WHEN bb_width = 0 THEN 0.5 ELSE bb_position END) < 0.2 THEN 'lower' ELSE 'middle' END AS band_status,
  CASE WHEN volume_ratio > 1.5 THEN 'high' WHEN volume_ratio < 0.5 THEN 'low' ELSE 'normal' END AS volume_status
FROM ({INDICATORS_SQL})
"""

VOTE_SIGNAL_SQL = f"""
SELECT symbol, trade_date, score,
  CAST(CASE WHEN score >= 2 THEN 1 WHEN score <= -2 THEN -1 ELSE 0 END AS INTEGER) AS direction,
  CAST(20 * abs(score) AS INTEGER) AS strength
FROM (
  SELECT symbol, trade_date, CAST(
    (CASE WHEN rsi14 < 30 THEN 1 WHEN rsi14 > 70 THEN -1 ELSE 0 END)
    + (CASE WHEN macd > macd_signal THEN 1 WHEN macd < macd_signal THEN -1 ELSE 0 END)
    + (CASE WHEN round(sma20, 9) > round(sma50, 9) THEN 1 WHEN round(sma20, 9) < round(sma50, 9) THEN -1 ELSE 0 END)
    + (CASE WHEN round(close, 9) < round(bb_lower, 9) THEN 1 WHEN round(close, 9) > round(bb_upper, 9) THEN -1 ELSE 0 END)
    + (CASE WHEN stoch_k < 20 THEN 1 WHEN stoch_k > 80 THEN -1 ELSE 0 END) AS INTEGER) AS score
  FROM ({INDICATORS_SQL})
)
"""

# Per-bar three-factor call; also the first step of the board's SQL.
CONFIDENCE_BARS_SQL = f"""
SELECT *,
  CASE WHEN s >= 2 THEN 'BUY' WHEN s <= -2 THEN 'SELL' ELSE 'HOLD' END AS signal,
  least(greatest(CASE WHEN s > -2 AND s < 2 THEN (k1 + k2 + k3) / 3.0 * 0.8
                      WHEN abs(s) >= 3 THEN (k1 + k2 + k3) / 3.0 * 1.1
                      ELSE (k1 + k2 + k3) / 3.0 END, 0.25), 0.85) AS confidence
FROM (
  SELECT *,
    CASE WHEN weak THEN greatest(c1 - 0.15, 0.2) ELSE c1 END AS k1,
    CASE WHEN weak THEN greatest(c2 - 0.15, 0.2) ELSE c2 END AS k2,
    CASE WHEN weak THEN greatest(c3 - 0.15, 0.2) ELSE c3 END AS k3
  FROM (
    SELECT *,
      rs + ms + bs AS s,
      least(rc + va, 0.95) AS c1, least(mc + va, 0.95) AS c2, least(bc + va, 0.95) AS c3,
      (rk <> 'strong') AND ((CASE WHEN rk = 'moderate' THEN 1 ELSE 0 END) + (CASE WHEN mk = 'moderate' THEN 1 ELSE 0 END)
                            + (CASE WHEN bk = 'moderate' THEN 1 ELSE 0 END)) < 2 AS weak
    FROM (
      SELECT *,
        CASE WHEN rsi14 < 25 THEN 2.0 WHEN rsi14 < 35 THEN 1.0 WHEN rsi14 > 75 THEN -2.0 WHEN rsi14 > 65 THEN -1.0 ELSE 0.0 END AS rs,
        CASE WHEN rsi14 < 25 THEN 0.75 WHEN rsi14 < 35 THEN 0.55 WHEN rsi14 > 75 THEN 0.75 WHEN rsi14 > 65 THEN 0.55 ELSE 0.35 END AS rc,
        CASE WHEN rsi14 < 25 THEN 'strong' WHEN rsi14 < 35 THEN 'moderate' WHEN rsi14 > 75 THEN 'strong' WHEN rsi14 > 65 THEN 'moderate' ELSE 'weak' END AS rk,
        CASE WHEN macd > macd_signal THEN 1.0 ELSE -1.0 END AS ms,
        CASE WHEN abs(macd - macd_signal) > 0.01 * close THEN 0.65 ELSE 0.45 END AS mc,
        CASE WHEN abs(macd - macd_signal) > 0.01 * close THEN 'moderate' ELSE 'weak' END AS mk,
        CASE WHEN bb_position < 0.1 THEN 1.0 WHEN bb_position < 0.3 THEN 0.5 WHEN bb_position > 0.9 THEN -1.0 WHEN bb_position > 0.7 THEN -0.5 ELSE 0.0 END AS bs,
        CASE WHEN bb_position < 0.1 THEN 0.70 WHEN bb_position < 0.3 THEN 0.50 WHEN bb_position > 0.9 THEN 0.70 WHEN bb_position > 0.7 THEN 0.50 ELSE 0.30 END AS bc,
        CASE WHEN bb_position < 0.1 THEN 'moderate' WHEN bb_position < 0.3 THEN 'weak' WHEN bb_position > 0.9 THEN 'moderate' WHEN bb_position > 0.7 THEN 'weak' ELSE 'neutral' END AS bk,
        CASE WHEN volume_ratio > 2 THEN 0.20 WHEN volume_ratio > 1.5 THEN 0.10 WHEN volume_ratio > 1 THEN 0.05 ELSE -0.10 END AS va
      FROM ({INDICATORS_SQL})
    )
  )
)
"""

CONFIDENCE_SIGNAL_SQL = f"""
SELECT symbol, trade_date, signal, s AS score, confidence FROM ({CONFIDENCE_BARS_SQL})
"""

SIGNAL_BOARD_SQL = f"""
WITH c AS (SELECT * FROM ({CONFIDENCE_BARS_SQL}) WHERE trade_date <= DATE '2023-12-29'),
per AS (
  SELECT symbol,
    count(*) FILTER (WHERE trade_date >= DATE '2023-12-29' - INTERVAL 3 MONTH) AS n,
    stddev_samp(ret) FILTER (WHERE trade_date >= DATE '2023-12-29' - INTERVAL 3 MONTH) AS sd,
    max(trade_date) AS last_date
  FROM c GROUP BY symbol
),
board AS (
  SELECT c.symbol, l.sector, c.trade_date, c.signal, c.confidence,
    CASE WHEN c.confidence >= 0.85 THEN 'Strong' WHEN c.confidence >= 0.75 THEN 'Moderate' ELSE 'Weak' END AS tier,
    c.close, per.sd * sqrt(252) * 100 AS volatility_pct,
    CASE WHEN c.signal = 'BUY' THEN c.close * 0.995 WHEN c.signal = 'SELL' THEN c.close * 1.005 ELSE c.close END AS entry
  FROM c JOIN per ON per.symbol = c.symbol AND per.last_date = c.trade_date
  LEFT JOIN listings l ON l.symbol = c.symbol
  WHERE per.n >= 60 AND c.confidence >= 0.70
)
SELECT symbol, sector, trade_date, signal, confidence, tier, close, volatility_pct,
  CASE WHEN volatility_pct > 30 THEN 'High' WHEN volatility_pct > 20 THEN 'Medium' ELSE 'Low' END AS risk,
  entry,
  entry * CASE WHEN signal = 'BUY' THEN 0.95 WHEN signal = 'SELL' THEN 1.05 ELSE 0.95 END AS stop,
  entry * CASE WHEN signal = 'BUY' THEN 1.10 WHEN signal = 'SELL' THEN 0.90 ELSE 1.05 END AS target,
  CAST(row_number() OVER (ORDER BY CASE tier WHEN 'Strong' THEN 0 WHEN 'Moderate' THEN 1 ELSE 2 END,
                               confidence DESC, symbol) AS INTEGER) AS rank
FROM board
"""


STRATEGY_SIGNALS_SQL = f"""
WITH i AS (
  SELECT *, lag(sma10) OVER w AS p_sma10, lag(sma30) OVER w AS p_sma30, lag(rsi14) OVER w AS p_rsi,
    lag(macd) OVER w AS p_macd, lag(macd_signal) OVER w AS p_sig, lag(close) OVER w AS p_close,
    lag(bb_lower) OVER w AS p_lower, lag(bb_upper) OVER w AS p_upper
  FROM ({INDICATORS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, 'ma_crossover' AS strategy, CAST(CASE
    WHEN round(sma10, 9) > round(sma30, 9) AND round(p_sma10, 9) <= round(p_sma30, 9) THEN 1
    WHEN round(sma10, 9) < round(sma30, 9) AND round(p_sma10, 9) >= round(p_sma30, 9) THEN -1 ELSE 0 END AS INTEGER) AS signal FROM i
UNION ALL
SELECT symbol, trade_date, 'rsi_reversion', CAST(CASE
    WHEN rsi14 < 30 AND p_rsi >= 30 THEN 1 WHEN rsi14 > 70 AND p_rsi <= 70 THEN -1 ELSE 0 END AS INTEGER) FROM i
UNION ALL
SELECT symbol, trade_date, 'macd_momentum', CAST(CASE
    WHEN macd > macd_signal AND p_macd <= p_sig THEN 1 WHEN macd < macd_signal AND p_macd >= p_sig THEN -1 ELSE 0 END AS INTEGER) FROM i
UNION ALL
SELECT symbol, trade_date, 'bollinger', CAST(CASE
    WHEN round(close, 9) <= round(bb_lower, 9) AND round(p_close, 9) > round(p_lower, 9) THEN 1
    WHEN round(close, 9) >= round(bb_upper, 9) AND round(p_close, 9) < round(p_upper, 9) THEN -1 ELSE 0 END AS INTEGER) FROM i
"""

CHART_PATTERNS_SQL = f"""
SELECT symbol, trade_date,
  coalesce(round(sma50, 9) > round(sma200, 9) AND round(p50, 9) <= round(p200, 9), false) AS golden_cross,
  coalesce(round(sma50, 9) < round(sma200, 9) AND round(p50, 9) >= round(p200, 9), false) AS death_cross,
  coalesce(rsi14 > f_rsi, false) AND NOT coalesce(close > f_close, false) AS bullish_divergence,
  coalesce(close > f_close, false) AND NOT coalesce(rsi14 > f_rsi, false) AS bearish_divergence,
  n20 >= 10 AND coalesce(close > 0.98 * hi20, false) AS breakout,
  n20 >= 10 AND coalesce(close < 1.02 * lo20, false) AS breakdown
FROM (
  SELECT *, lag(sma50) OVER w AS p50, lag(sma200) OVER w AS p200,
    first_value(close) OVER w20 AS f_close, first_value(rsi14) OVER w20 AS f_rsi,
    count(close) OVER w20 AS n20, max(high) OVER w20 AS hi20, min(low) OVER w20 AS lo20
  FROM ({INDICATORS_SQL})
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
         w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
"""

LAST_CONFIDENCE_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS last_k FROM ({CONFIDENCE_BARS_SQL})
) WHERE last_k = 1
"""


FACTOR_SIGNAL_SQL = f"""
WITH i AS (
  SELECT *, row_number() OVER w AS n, lag(close, 4) OVER w AS c4, lag(macd) OVER w AS pm, lag(macd_signal) OVER w AS ps
  FROM ({INDICATORS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
v AS (
  SELECT symbol, trade_date, n,
    (CASE WHEN rsi14 < 30 THEN 2 ELSE 0 END)
    + (CASE WHEN sma20 IS NOT NULL AND close > sma20 THEN 1 ELSE 0 END)
    + (CASE WHEN macd > macd_signal THEN 1 ELSE 0 END) + (CASE WHEN macd > macd_signal AND pm <= ps THEN 1 ELSE 0 END)
    + (CASE WHEN (close - c4) / NULLIF(c4, 0) > 0.03 THEN 1 ELSE 0 END)
    + (CASE WHEN volume_ratio > 1.5 AND close > prev_close THEN 1 ELSE 0 END)
    + (CASE WHEN bb_position_raw < 0.2 THEN 1 ELSE 0 END) AS buy_votes,
    (CASE WHEN rsi14 > 70 THEN 2 ELSE 0 END)
    + (CASE WHEN sma20 IS NOT NULL AND NOT (close > sma20) THEN 1 ELSE 0 END)
    + (CASE WHEN NOT (macd > macd_signal) THEN 1 ELSE 0 END) + (CASE WHEN NOT (macd > macd_signal) AND pm >= ps THEN 1 ELSE 0 END)
    + (CASE WHEN (close - c4) / NULLIF(c4, 0) < -0.03 THEN 1 ELSE 0 END)
    + (CASE WHEN volume_ratio > 1.5 AND NOT coalesce(close > prev_close, false) THEN 1 ELSE 0 END)
    + (CASE WHEN bb_position_raw > 0.8 THEN 1 ELSE 0 END) AS sell_votes,
    50.0 + (CASE WHEN rsi14 < 30 OR rsi14 > 70 THEN 10.0 ELSE 0.0 END) + (CASE WHEN rsi14 >= 40 AND rsi14 <= 60 THEN 5.0 ELSE 0.0 END)
    + (CASE WHEN sma20 IS NOT NULL AND abs((close - sma20) / NULLIF(sma20, 0)) > 0.02 THEN 5.0 ELSE 0.0 END)
    + (CASE WHEN (macd > macd_signal AND pm <= ps) OR (NOT (macd > macd_signal) AND pm >= ps) THEN 10.0 ELSE 0.0 END)
    + (CASE WHEN (close - c4) / NULLIF(c4, 0) > 0.03 OR (close - c4) / NULLIF(c4, 0) < -0.03 THEN 5.0 ELSE 0.0 END)
    + (CASE WHEN volume_ratio > 1.5 THEN 5.0 ELSE 0.0 END)
    + (CASE WHEN bb_position_raw < 0.2 OR bb_position_raw > 0.8 THEN 5.0 ELSE 0.0 END) AS score
  FROM i
)
SELECT symbol, trade_date,
  CASE WHEN buy_votes + sell_votes = 0 THEN 'HOLD' WHEN buy_votes / (buy_votes + sell_votes) > 0.6 THEN 'BUY'
       WHEN buy_votes / (buy_votes + sell_votes) < 0.4 THEN 'SELL' ELSE 'HOLD' END AS signal,
  least(greatest(CASE WHEN buy_votes + sell_votes = 0 THEN 50.0
    WHEN buy_votes / (buy_votes + sell_votes) > 0.6 OR buy_votes / (buy_votes + sell_votes) < 0.4
      THEN least(90.0, score + 50 * abs(buy_votes / (buy_votes + sell_votes) - 0.5))
    ELSE least(80.0, score) END, 40.0), 95.0) AS confidence,
  CAST(buy_votes AS INTEGER) AS buy_votes, CAST(sell_votes AS INTEGER) AS sell_votes
FROM v WHERE n >= 30
"""
