"""Batch jobs over bars, fundamentals and the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.columns import NY_TZ
from equilens.operators import market as mkt
from equilens.plans.common import DEFAULT_AS_OF, STRIP_SQL, VALID_BARS_SQL, bars
from equilens.session import read_table, scratch_path
from equilens.sources import bars as bar_src
from equilens.sources import feeds, sinks
from equilens.sources import fundamentals as fund


def ingest_daily_bars(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validated daily bars, upserted into the bar table under ``out_dir`` (default:
    a new folder), beside a quarantine of rejected landings."""
    raw = read_table(spark, root, "daily_bars")
    out_dir = out_dir or scratch_path(spark, "daily-bars")
    return bar_src.upsert_daily_bars(spark, raw, out_dir, out_dir + "/quarantine")


def ingest_bar_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed bars from uploaded CSV lines, written under ``out_dir`` (default: a new
    folder) beside a count of dropped lines for each file."""
    lines = read_table(spark, root, "bar_files").dropDuplicates(["file_name", "line_no"])
    typed = bar_src.ingest_bar_files(lines)
    out_dir = out_dir or scratch_path(spark, "bar-files")
    sinks.write_table(bar_src.dropped_lines_per_file(lines), out_dir + "/dropped")
    return sinks.written(typed, out_dir + "/bars")


def ingest_trade_ticks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean prints keyed by sequence number, written under ``out_dir`` (default: a
    new folder) beside the quarantine; a rerun replaces both."""
    raw = read_table(spark, root, "trade_ticks")
    clean = feeds.ingest_trade_ticks(raw)
    out_dir = out_dir or scratch_path(spark, "ticks")
    sinks.write_table(feeds.quarantined_ticks(raw), out_dir + "/quarantine")
    dated = clean.withColumn("trade_date", F.to_date(F.from_utc_timestamp("ts", NY_TZ)))
    return sinks.written(dated, out_dir + "/ticks", ["trade_date"]).drop("trade_date")


# Lookback of the named periods, in calendar days; an unknown name means 90.
PERIOD_DAYS = {"1mo": 30, "3mo": 90, "6mo": 180, "1y": 365, "2y": 730, "5y": 1825}


def scan_bars(
    spark: SparkSession,
    root: str,
    symbols: list[str] | None = None,
    period: str | None = None,
    start=None,
    end=None,
    as_of=DEFAULT_AS_OF,
    round_prices: bool = False,
) -> DataFrame:
    """Validated bars for some symbols over a named period before ``as_of`` or
    a [start, end] date range; prices optionally rounded to 2 decimals.

    The symbol list and the date bounds reach the Parquet scan as filters.
    """
    if period is not None:
        end = as_of
        start = F.date_sub(F.lit(as_of).cast("date"), PERIOD_DAYS.get(period, 90))
    b = bars(spark, root, until=end, since=start)
    if symbols is not None:
        b = b.filter(F.col("symbol").isin(list(symbols)))
    if round_prices:
        b = b.withColumns({c: F.round(c, 2) for c in ["open", "high", "low", "close"]})
    return b


def bar_spreads(spark: SparkSession, root: str) -> DataFrame:
    """High-low and close-open spreads of every bar, and whether it closed down."""
    b = bars(spark, root)
    return b.select(
        "symbol", "trade_date", (F.col("high") - F.col("low")).alias("hl_spread"),
        (F.col("close") - F.col("open")).alias("oc_spread"), (F.col("close") < F.col("open")).alias("down_bar"),
    )


def minute_bars(spark: SparkSession, root: str, interval: str = "1 minute") -> DataFrame:
    """Intraday bars from the clean print table, the batch twin of the live bars."""
    return bar_src.interval_bars(feeds.ingest_trade_ticks(read_table(spark, root, "trade_ticks")), interval)


def load_universe(spark: SparkSession, root: str) -> DataFrame:
    return feeds.load_universe(read_table(spark, root, "listings"))


def resample_bars(spark: SparkSession, root: str, unit: str | None = None) -> DataFrame:
    """Bars per week or month; without a unit, both."""
    daily = bars(spark, root)
    if unit is not None:
        return bar_src.resample_bars(daily, unit)
    return bar_src.resample_bars(daily, "week").unionByName(bar_src.resample_bars(daily, "month"))


def sector_bars(spark: SparkSession, root: str, sector: str = "financial") -> DataFrame:
    return bar_src.sector_bars(bars(spark, root), read_table(spark, root, "listings"), sector)


def latest_quotes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return mkt.latest_quotes(bars(spark, root, until=as_of), as_of)


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    return mkt.price_summary(bars(spark, root))


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    return mkt.period_returns(bars(spark, root))


def sector_momentum(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return mkt.sector_momentum(bars(spark, root), read_table(spark, root, "listings"), n)


def sector_performance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return mkt.sector_performance(bars(spark, root, until=as_of), read_table(spark, root, "listings"), as_of)


def sector_correlations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return mkt.sector_correlations(bars(spark, root, until=as_of), read_table(spark, root, "listings"), as_of)


def market_mood(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return mkt.market_mood(bars(spark, root, until=as_of), as_of)


def trailing_dividends(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return mkt.trailing_dividends(read_table(spark, root, "dividend_events"), bars(spark, root, until=as_of), as_of)


def adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars adjusted backwards for dividends, for returns that include them."""
    dividends = mkt.dividends_by_date(read_table(spark, root, "dividend_events").filter("amount > 0"))
    return mkt.adjusted_bars(bars(spark, root), dividends)


def scan_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    return fund.scan_fundamentals(read_table(spark, root, "listings"), read_table(spark, root, "company_facts"))


def screen_stocks(spark: SparkSession, root: str, **bounds) -> DataFrame:
    """Stocks passing optional bounds: min_market_cap, max_pe, min_dividend_yield, min_roe, sector."""
    return fund.screen_stocks(read_table(spark, root, "listings"), read_table(spark, root, "company_facts"), **bounds)


def reit_metrics(spark: SparkSession, root: str) -> DataFrame:
    return fund.reit_metrics(read_table(spark, root, "listings"), read_table(spark, root, "company_facts"))


def financial_metrics(spark: SparkSession, root: str) -> DataFrame:
    return fund.financial_metrics(read_table(spark, root, "listings"), read_table(spark, root, "company_facts"))


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sector (benchmarks excluded): members, momentum, mean positive P/E,
    mean non-zero yield in percent and total market cap."""
    listings = read_table(spark, root, "listings")
    snap = fund.with_listing(listings, read_table(spark, root, "company_facts")).filter(F.col("sector") != mkt.BENCHMARKS)
    y = F.col("dividend_yield")
    yield_pct = F.when(y >= 1, y).otherwise(y * 100)
    agg = snap.groupBy("sector").agg(
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list("symbol")).alias("members"),
        F.coalesce(F.avg(F.when(F.col("trailing_pe") > 0, F.col("trailing_pe"))), F.lit(0.0)).alias("avg_pe"),
        F.coalesce(F.avg(F.when(y != 0, yield_pct)), F.lit(0.0)).alias("avg_yield_pct"),
        F.coalesce(F.sum("market_cap"), F.lit(0)).cast("bigint").alias("total_market_cap"),
    )
    mom = mkt.sector_momentum(bars(spark, root), listings).select("sector", "momentum")
    return agg.join(mom, "sector", "left").select(
        "sector", "count", "members", F.coalesce("momentum", F.lit(0.0)).alias("momentum"),
        "avg_pe", "avg_yield_pct", "total_market_cap",
    )


def enrich_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars with sector ('unknown' when unlisted) and sector-specific fundamentals."""
    dim = fund.sector_fundamentals(read_table(spark, root, "listings"), read_table(spark, root, "company_facts"))
    joined = bars(spark, root).join(dim, "symbol", "left")
    return joined.select(
        "symbol", "trade_date", "close", F.coalesce("sector", F.lit("unknown")).alias("sector"),
        "trailing_yield_pct", "price_to_book",
    )


def record_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Normalised orders with totals.  Under ``out_dir`` (default: a new folder)
    rejected orders go to a quarantine and valid ones are appended to the history
    by trade date, a rerun adding nothing."""
    ledger = read_table(spark, root, "ledger_txns")
    orders = feeds.record_transactions(ledger)
    out_dir = out_dir or scratch_path(spark, "orders")
    sinks.write_table(feeds.rejected_orders(ledger), out_dir + "/rejected")
    return sinks.append_new(spark, orders, out_dir + "/history", ["txn_id"], ["trade_date"]).select(*feeds.ORDER_COLUMNS)


def feedback_jsonl(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parsed survey answers, appended to the feedback table at ``out_dir``
    (default: a new folder)."""
    parsed = feeds.feedback_jsonl(read_table(spark, root, "feedback_lines"))
    return sinks.append_new(spark, parsed, out_dir or scratch_path(spark, "feedback"), ["line_id"]).select(*parsed.columns)


def feedback_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Counts, mean ratings, success rates, targets and a usability score, exported
    to ``out_dir`` (default: a new folder) as CSV with a header."""
    from equilens.operators.reports import feedback_report as report

    df = report(feeds.feedback_jsonl(read_table(spark, root, "feedback_lines")))
    return sinks.write_csv(df.coalesce(1), out_dir or scratch_path(spark, "feedback-report"))


def market_session(spark: SparkSession, root: str) -> DataFrame:
    from equilens.functions.clock import market_session as clock

    ticks = feeds.ingest_trade_ticks(read_table(spark, root, "trade_ticks"))
    return ticks.select("tick_id", *clock(F.col("ts")))


def default_out(spark: SparkSession, label: str) -> str:
    return scratch_path(spark, label)


# SQL statements stating what the jobs above return, over the landed tables.
_NY_DATE = "CAST(timezone('America/New_York', {}) AS DATE)"

INGEST_DAILY_BARS_SQL = VALID_BARS_SQL

_NUMBERED_BARS = f"""
SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY symbol) AS n,
  lag(close) OVER w AS prev_close
FROM ({VALID_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""

LATEST_QUOTES_SQL = f"""
SELECT symbol, trade_date, close AS price, close - prev_close AS change,
  coalesce(100 * (close - prev_close) / NULLIF(prev_close, 0), 0.0) AS change_pct, volume
FROM ({_NUMBERED_BARS}) WHERE k = n AND n >= 2
"""

PRICE_SUMMARY_SQL = f"""
SELECT symbol, low AS day_low, high AS day_high,
  CASE WHEN k < 5 THEN 0.0 ELSE 100 * (close / NULLIF(c4, 0) - 1) END AS week_change_pct,
  CASE WHEN k < 20 THEN 100 * (close / NULLIF(first_close, 0) - 1) ELSE 100 * (close / NULLIF(c19, 0) - 1) END AS month_change_pct,
  avg_volume,
  CASE WHEN coalesce(v5, 0) = 0 THEN 1.0 ELSE volume / v5 END AS volume_ratio5,
  CASE WHEN coalesce(close >= prev_close, true) THEN 'up' ELSE 'down' END AS direction
FROM (
  SELECT *, lag(close, 4) OVER w AS c4, lag(close, 19) OVER w AS c19, first_value(close) OVER w AS first_close,
    avg(volume) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS v5,
    avg(volume) OVER (PARTITION BY symbol) AS avg_volume
  FROM ({_NUMBERED_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
) WHERE k = n
"""

PERIOD_RETURNS_SQL = f"""
SELECT symbol,
  close / NULLIF(c1, 0) - 1 AS ret_1, close / NULLIF(c5, 0) - 1 AS ret_5, close / NULLIF(c21, 0) - 1 AS ret_21,
  close / NULLIF(c63, 0) - 1 AS ret_63, close / NULLIF(c126, 0) - 1 AS ret_126, close / NULLIF(c252, 0) - 1 AS ret_252,
  best AS best_day, worst AS worst_day
FROM (
  SELECT *, max(r) OVER w252 AS best, min(r) OVER w252 AS worst
  FROM (
    SELECT *, close / NULLIF(prev_close, 0) - 1 AS r, lag(close, 1) OVER w AS c1, lag(close, 5) OVER w AS c5,
      lag(close, 21) OVER w AS c21, lag(close, 63) OVER w AS c63, lag(close, 126) OVER w AS c126, lag(close, 252) OVER w AS c252
    FROM ({_NUMBERED_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
  ) WINDOW w252 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
) WHERE k = n
"""

RESAMPLE_BARS_SQL = f"""
SELECT symbol, unit, CAST(date_trunc(unit, trade_date) AS DATE) AS period_start,
  first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM ({VALID_BARS_SQL}), (VALUES ('week'), ('month')) units (unit) GROUP BY ALL
"""

LOAD_UNIVERSE_SQL = """
SELECT symbol, sector,
  CAST(row_number() OVER (ORDER BY CASE sector WHEN 'benchmarks' THEN 5 WHEN 'technology' THEN 0 WHEN 'financial' THEN 1
                                              WHEN 'real_estate' THEN 2 WHEN 'healthcare' THEN 3 ELSE 4 END,
                                   sector, list_ord, symbol) AS INTEGER) AS position,
  count(*) OVER (PARTITION BY sector) AS sector_count, count(*) OVER () AS total
FROM listings
"""

SECTOR_BARS_SQL = f"""
SELECT b.* FROM ({VALID_BARS_SQL}) b WHERE b.symbol IN (SELECT symbol FROM listings WHERE sector = 'financial')
"""

SECTOR_MOMENTUM_SQL = f"""
SELECT l.sector, coalesce(round(avg(m.momentum), 2), 0.0) AS momentum, count(m.momentum) AS members_used
FROM listings l LEFT JOIN (
  SELECT symbol, 100 * (close / NULLIF(c19, 0) - 1) AS momentum
  FROM (SELECT *, lag(close, 19) OVER (PARTITION BY symbol ORDER BY trade_date) AS c19 FROM ({_NUMBERED_BARS}))
  WHERE k = n AND n >= 20
) m ON m.symbol = l.symbol
WHERE l.sector <> 'benchmarks'
GROUP BY l.sector
"""

SECTOR_PERFORMANCE_SQL = f"""
WITH b AS (SELECT * FROM ({VALID_BARS_SQL})),
d AS (SELECT max(trade_date) AS as_of FROM b),
per AS (
  SELECT symbol, 100 * (last(close ORDER BY trade_date) / first(close ORDER BY trade_date) - 1) AS r
  FROM b, d WHERE trade_date <= as_of AND trade_date >= as_of - INTERVAL 1 MONTH
  GROUP BY symbol HAVING count(*) >= 2
)
SELECT l.sector, avg(per.r) AS performance, count(*) AS members
FROM listings l LEFT JOIN per ON per.symbol = l.symbol GROUP BY l.sector
"""

MARKET_MOOD_SQL = f"""
WITH q AS ({LATEST_QUOTES_SQL})
SELECT coalesce(sum(change_pct), 0.0) / 3.0 AS mood_score,
  CASE WHEN coalesce(sum(change_pct), 0.0) / 3.0 > 1 THEN 'strongly bullish'
       WHEN coalesce(sum(change_pct), 0.0) / 3.0 > 0 THEN 'moderately bullish'
       WHEN coalesce(sum(change_pct), 0.0) / 3.0 > -1 THEN 'neutral' ELSE 'bearish' END AS mood
FROM q WHERE symbol IN ('BMXA', 'BMXB', 'BMXC')
"""

TRAILING_DIVIDENDS_SQL = f"""
WITH d AS (
  SELECT symbol, count(*) AS payments, sum(amount) AS total_amount
  FROM (SELECT DISTINCT symbol, ex_date, amount FROM dividend_events)
  WHERE amount IS NOT NULL
    AND {_NY_DATE.format('ex_date')} BETWEEN DATE '2023-12-29' - INTERVAL 365 DAY AND DATE '2023-12-29'
  GROUP BY symbol
),
c AS (SELECT symbol, last(close ORDER BY trade_date) AS close FROM ({VALID_BARS_SQL}) WHERE trade_date <= DATE '2023-12-29' GROUP BY symbol)
SELECT d.symbol, d.payments, d.total_amount, 100 * d.total_amount / NULLIF(c.close, 0) AS trailing_yield_pct
FROM d LEFT JOIN c ON c.symbol = d.symbol
"""

RECORD_TRANSACTIONS_SQL = f"""
SELECT txn_id, portfolio_id, symbol, side, quantity, price, coalesce(commission, 0.0) AS commission,
  quantity * price AS total, {_NY_DATE.format('ts')} AS trade_date
FROM (
  SELECT DISTINCT txn_id, portfolio_id, upper({STRIP_SQL.format('symbol')}) AS symbol, upper({STRIP_SQL.format('side')}) AS side,
    quantity, price, commission, ts
  FROM ledger_txns
) WHERE side IN ('BUY', 'SELL') AND quantity > 0
"""

INGEST_TRADE_TICKS_SQL = f"""
SELECT tick_id, symbol, ts, price, size, venue, received_at,
  (timezone('America/New_York', ts) - date_trunc('day', timezone('America/New_York', ts)))
    BETWEEN INTERVAL '9 hours 30 minutes' AND INTERVAL '16 hours' AS regular
FROM (SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY received_at) AS rn FROM trade_ticks)
WHERE rn = 1 AND price IS NOT NULL AND price > 0 AND size IS NOT NULL AND size > 0
"""

_FACT_COLUMNS = ["symbol", "snapshot_ts", "name", "sector", "industry", "description", "recommendation", *fund.MEASURES]
_LATEST_FACTS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT f.*, row_number() OVER (PARTITION BY symbol ORDER BY snapshot_ts DESC,
    {" + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _FACT_COLUMNS)} DESC) AS rn
  FROM (SELECT DISTINCT * FROM company_facts) f
) WHERE rn = 1
"""

SCAN_FUNDAMENTALS_SQL = f"""
SELECT l.symbol, l.sector, coalesce(f.current_price, f.regular_market_price, 0.0) AS price,
  CAST(coalesce(f.market_cap, 0) AS BIGINT) AS market_cap, coalesce(f.trailing_pe, 0.0) AS trailing_pe,
  coalesce(f.forward_pe, 0.0) AS forward_pe, coalesce(f.price_to_book, 0.0) AS price_to_book,
  coalesce(f.dividend_yield, 0.0) AS dividend_yield, coalesce(f.roe, 0.0) AS roe,
  coalesce(f.profit_margin, 0.0) AS profit_margin, coalesce(f.beta, 1.0) AS beta
FROM listings l LEFT JOIN ({_LATEST_FACTS}) f ON f.symbol = l.symbol
"""

SCREEN_STOCKS_SQL = f"""
SELECT l.symbol, l.sector, f.market_cap, f.trailing_pe, f.dividend_yield, f.roe
FROM listings l LEFT JOIN ({_LATEST_FACTS}) f ON f.symbol = l.symbol
"""

REIT_METRICS_SQL = f"""
SELECT l.symbol, coalesce(l.subsector, 'Diversified') AS subsector,
  CASE WHEN f.dividend_yield < 1 THEN f.dividend_yield * 100 ELSE f.dividend_yield END AS dividend_yield_pct,
  CASE WHEN f.trailing_dividend_yield < 1 THEN f.trailing_dividend_yield * 100 ELSE f.trailing_dividend_yield END AS trailing_yield_pct,
  coalesce(round(1.35 * f.net_income::DOUBLE / NULLIF(f.shares_outstanding::DOUBLE, 0), 2), 0.0) AS ffo_per_share,
  CASE WHEN coalesce(f.beta, 1.0) > 1.2 THEN 'High' WHEN coalesce(f.beta, 1.0) > 0.8 THEN 'Moderate' ELSE 'Low' END AS rate_sensitivity
FROM listings l LEFT JOIN ({_LATEST_FACTS}) f ON f.symbol = l.symbol
WHERE l.sector = 'real_estate'
"""

FINANCIAL_METRICS_SQL = f"""
SELECT l.symbol, l.industry AS company_type, f.roe * 100 AS roe_pct, f.roa * 100 AS roa_pct,
  f.profit_margin * 100 AS profit_margin_pct, f.dividend_yield * 100 AS dividend_yield_pct,
  CASE WHEN l.industry = 'bank' THEN round(350 * f.profit_margin, 2) END AS nim_proxy,
  CASE WHEN l.industry = 'bank' THEN CASE WHEN f.operating_margin > 0 THEN round(100 * (1 - f.operating_margin), 2) ELSE 0.0 END END AS efficiency,
  CASE WHEN l.industry = 'bank' THEN 13.0 END AS tier1,
  CASE WHEN l.industry = 'payments' THEN f.operating_margin * 100 END AS operating_margin_pct,
  CASE WHEN l.industry = 'payments' THEN f.revenue_growth * 100 END AS revenue_growth_pct,
  CASE WHEN l.industry = 'asset_manager' THEN round(37 * f.market_cap / 1e9, 2) END AS aum_proxy
FROM listings l LEFT JOIN ({_LATEST_FACTS}) f ON f.symbol = l.symbol
WHERE l.sector = 'financial'
"""

ENRICH_BARS_SQL = f"""
SELECT b.symbol, b.trade_date, b.close, coalesce(l.sector, 'unknown') AS sector,
  CASE WHEN l.sector = 'real_estate' THEN
    CASE WHEN f.trailing_dividend_yield < 1 THEN f.trailing_dividend_yield * 100 ELSE f.trailing_dividend_yield END END AS trailing_yield_pct,
  CASE WHEN l.sector = 'financial' THEN f.price_to_book END AS price_to_book
FROM ({VALID_BARS_SQL}) b LEFT JOIN listings l ON l.symbol = b.symbol
LEFT JOIN ({_LATEST_FACTS}) f ON f.symbol = b.symbol
"""


MARKET_SESSION_SQL = f"""
WITH t AS (
  SELECT tick_id, timezone('America/New_York', ts) AS lt FROM ({INGEST_TRADE_TICKS_SQL})
),
m AS (
  SELECT tick_id, lt, CAST(lt AS DATE) AS d, isodow(lt) - 1 AS wd,
    epoch(lt - date_trunc('day', lt)) / 60.0 AS mins FROM t
)
SELECT tick_id,
  wd < 5 AND mins >= 570 AND mins <= 960 AS is_open,
  CASE WHEN wd < 5 AND mins >= 570 AND mins <= 960 THEN 960 - mins END AS minutes_to_close,
  timezone('America/New_York',
    (CASE WHEN wd < 5 AND mins < 570 THEN d
          ELSE d + CAST(CASE WHEN wd = 4 THEN 3 WHEN wd = 5 THEN 2 ELSE 1 END AS INTEGER) END) + INTERVAL '9 hours 30 minutes'
  ) AS next_open
FROM m
"""


def quarantined_bars(spark: SparkSession, root: str) -> DataFrame:
    """Latest landings per symbol and session that ingest rejects, with the reason."""
    return bar_src.quarantined_bars(read_table(spark, root, "daily_bars")).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "fetched_at", "reason"
    )


def order_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Entered orders that normalisation rejects (bad side, non-positive quantity)."""
    return feeds.rejected_orders(read_table(spark, root, "ledger_txns")).select(
        "txn_id", "portfolio_id", "symbol", "side", "quantity", "price", "trade_date", "reason"
    )


FEEDBACK_JSONL_SQL = """
SELECT line_id,
  TRY_CAST(json_extract_string(raw, '$.timestamp') AS TIMESTAMP) AS ts,
  TRY_CAST(json_extract_string(raw, '$.clarity') AS INTEGER) AS clarity,
  TRY_CAST(json_extract_string(raw, '$.trust') AS INTEGER) AS trust,
  TRY_CAST(json_extract_string(raw, '$.learning') AS INTEGER) AS learning,
  TRY_CAST(json_extract_string(raw, '$.actionable') AS INTEGER) AS actionable,
  TRY_CAST(json_extract_string(raw, '$.satisfaction') AS INTEGER) AS satisfaction,
  json_extract_string(raw, '$.comments') AS comments,
  json_extract_string(raw, '$.session_id') AS session_id
FROM feedback_lines WHERE json_valid(raw) AND json_type(raw::JSON) = 'OBJECT'
"""

INGEST_BAR_FILES_SQL = """
WITH lines AS (
  SELECT DISTINCT file_name, line_no, raw_line FROM bar_files WHERE line_no > 1
),
cells AS (
  SELECT regexp_extract(file_name, '^(.*)_real\\.csv$', 1) AS symbol,
    string_split(regexp_replace(raw_line, '^\\s+|[\\s\\r]+$', '', 'g'), ',') AS c
  FROM lines
),
typed AS (
  SELECT symbol, TRY_CAST(TRY_STRPTIME(trim(c[1]), '%Y-%m-%d') AS DATE) AS trade_date,
    TRY_CAST(trim(c[2]) AS DOUBLE) AS open, TRY_CAST(trim(c[3]) AS DOUBLE) AS high, TRY_CAST(trim(c[4]) AS DOUBLE) AS low,
    TRY_CAST(trim(c[5]) AS DOUBLE) AS close, TRY_CAST(trim(c[6]) AS DOUBLE) AS vol
  FROM cells
)
SELECT symbol, trade_date,
  CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
  CASE WHEN isfinite(low) THEN low END AS low, close,
  CAST(trunc(CASE WHEN isfinite(vol) THEN vol END) AS BIGINT) AS volume
FROM typed WHERE close IS NOT NULL AND isfinite(close) AND trade_date IS NOT NULL
"""


SECTOR_SUMMARY_SQL = f"""
WITH f AS (
  SELECT l.symbol, l.sector, x.trailing_pe, x.dividend_yield, x.market_cap
  FROM listings l LEFT JOIN ({_LATEST_FACTS}) x ON x.symbol = l.symbol WHERE l.sector <> 'benchmarks'
),
m AS ({SECTOR_MOMENTUM_SQL})
SELECT f.sector, count(*) AS count, list_sort(list(f.symbol)) AS members, coalesce(any_value(m.momentum), 0.0) AS momentum,
  coalesce(avg(f.trailing_pe) FILTER (WHERE f.trailing_pe > 0), 0.0) AS avg_pe,
  coalesce(avg(CASE WHEN f.dividend_yield >= 1 THEN f.dividend_yield ELSE f.dividend_yield * 100 END) FILTER (WHERE f.dividend_yield <> 0), 0.0) AS avg_yield_pct,
  CAST(coalesce(sum(f.market_cap), 0) AS BIGINT) AS total_market_cap
FROM f LEFT JOIN m ON m.sector = f.sector GROUP BY f.sector
"""

SECTOR_CORRELATIONS_SQL = f"""
WITH b AS (
  SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS r FROM ({VALID_BARS_SQL})
),
d AS (SELECT max(trade_date) AS as_of FROM b),
sd AS (
  SELECT l.sector, b.trade_date, avg(b.r) AS r
  FROM b JOIN listings l ON l.symbol = b.symbol, d
  WHERE l.sector <> 'benchmarks' AND b.r IS NOT NULL AND b.trade_date <= d.as_of AND b.trade_date >= d.as_of - INTERVAL 6 MONTH
  GROUP BY l.sector, b.trade_date
),
names AS (SELECT DISTINCT sector FROM listings WHERE sector <> 'benchmarks'),
pairs AS (
  SELECT a.sector AS sector_a, c.sector AS sector_b, count(*) AS days, var_pop(a.r) AS va, var_pop(c.r) AS vb, corr(a.r, c.r) AS rho
  FROM sd a JOIN sd c ON a.trade_date = c.trade_date AND a.sector < c.sector GROUP BY a.sector, c.sector
),
one AS (
  SELECT a.sector AS sector_a, c.sector AS sector_b, CASE WHEN days >= 2 AND va > 0 AND vb > 0 THEN rho END AS correlation, coalesce(days, 0) AS days
  FROM names a JOIN names c ON a.sector < c.sector LEFT JOIN pairs ON sector_a = a.sector AND sector_b = c.sector
)
SELECT * FROM one
UNION ALL SELECT sector_b, sector_a, correlation, days FROM one
UNION ALL SELECT n.sector, n.sector, 1.0, count(sd.sector) FROM names n LEFT JOIN sd USING (sector) GROUP BY n.sector
"""


FEEDBACK_REPORT_SQL = f"""
WITH f AS ({FEEDBACK_JSONL_SQL}),
a AS (
  SELECT count(*) AS responses, avg(clarity) AS mc, avg(trust) AS mt, avg(learning) AS ml, avg(actionable) AS ma,
    avg(satisfaction) AS ms,
    100.0 * count(*) FILTER (WHERE clarity >= 4) / NULLIF(count(clarity), 0) AS cs,
    100.0 * count(*) FILTER (WHERE trust >= 4) / NULLIF(count(trust), 0) AS ts_,
    100.0 * count(*) FILTER (WHERE learning >= 4) / NULLIF(count(learning), 0) AS ls
  FROM f
)
SELECT responses, coalesce(mc, 0.0) AS mean_clarity, coalesce(mt, 0.0) AS mean_trust, coalesce(ml, 0.0) AS mean_learning,
  coalesce(ma, 0.0) AS mean_actionable, coalesce(ms, 0.0) AS mean_satisfaction,
  coalesce(cs, 0.0) AS clarity_success, coalesce(ts_, 0.0) AS trust_success, coalesce(ls, 0.0) AS learning_success,
  coalesce(cs, 0.0) >= 80 AS clarity_target_met, coalesce(ts_, 0.0) >= 80 AS trust_target_met,
  CASE WHEN (ms IS NOT NULL)::INT + (mt IS NOT NULL)::INT + (ma IS NOT NULL)::INT = 0 THEN 0.0
       ELSE 25 * (coalesce(ms - 1, 0) + coalesce(mt - 1, 0) + coalesce(ma - 1, 0))
            / ((ms IS NOT NULL)::INT + (mt IS NOT NULL)::INT + (ma IS NOT NULL)::INT) END AS usability
FROM a
"""


# Intraday one-minute bars: clean regular-session prints that arrived within
# ten minutes of their event time, per symbol and minute.
MINUTE_BARS_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY received_at) AS rn FROM trade_ticks
  ) WHERE rn = 1 AND price > 0 AND size > 0
    AND (timezone('America/New_York', ts) - date_trunc('day', timezone('America/New_York', ts)))
        BETWEEN INTERVAL '9 hours 30 minutes' AND INTERVAL '16 hours'
    AND received_at - ts <= INTERVAL 10 MINUTE
)
SELECT symbol, date_trunc('minute', ts) AS minute,
  first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY ts, tick_id) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS ticks
FROM t GROUP BY symbol, date_trunc('minute', ts)
"""
