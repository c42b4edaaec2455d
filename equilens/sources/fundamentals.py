"""Vendor fundamentals: latest snapshot per symbol, defaults, screens, sector metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.columns import safe_div

MEASURES = [
    "market_cap", "net_income", "shares_outstanding", "current_price", "regular_market_price",
    "target_price", "trailing_pe", "forward_pe", "price_to_book", "book_value", "dividend_yield",
    "trailing_dividend_yield", "payout_ratio", "profit_margin", "operating_margin", "roe", "roa",
    "revenue_growth", "earnings_growth", "debt_to_equity", "beta", "high_52w", "low_52w",
]


def latest_snapshot(facts: DataFrame) -> DataFrame:
    """The newest snapshot per symbol; on a tie of ``snapshot_ts`` the row with
    more non-NULL fields wins (repeated rows are identical, so count once)."""
    filled = sum(F.col(c).isNotNull().cast("int") for c in facts.columns)
    w = Window.partitionBy("symbol").orderBy(
        F.col("snapshot_ts").desc(), F.col("_filled").desc(), F.xxhash64(*facts.columns)
    )
    return (
        facts.withColumn("_filled", filled)
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .drop("_rn", "_filled")
    )


def with_listing(listings: DataFrame, facts: DataFrame, sector: str | None = None) -> DataFrame:
    """Every listings symbol (optionally of one sector) with its latest raw snapshot."""
    dim = listings.select("symbol", "sector", "industry", "subsector", "list_ord")
    if sector is not None:
        dim = dim.filter(F.col("sector") == sector)
    snap = latest_snapshot(facts).drop("sector", "industry", "name")
    return dim.join(snap, "symbol", "left")


def scan_fundamentals(listings: DataFrame, facts: DataFrame) -> DataFrame:
    """Latest fundamentals with the app's defaults: price from current, else
    regular market, else 0; beta 1; the other published numbers 0."""
    df = with_listing(listings, facts)
    return df.select(
        "symbol",
        "sector",
        F.coalesce("current_price", "regular_market_price", F.lit(0.0)).alias("price"),
        F.coalesce(F.col("market_cap"), F.lit(0)).cast("bigint").alias("market_cap"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["trailing_pe", "forward_pe", "price_to_book", "dividend_yield", "roe", "profit_margin"]],
        F.coalesce(F.col("beta"), F.lit(1.0)).alias("beta"),
    )


def screen_stocks(
    listings: DataFrame,
    facts: DataFrame,
    min_market_cap: float | None = None,
    max_pe: float | None = None,
    min_dividend_yield: float | None = None,
    min_roe: float | None = None,
    sector: str | None = None,
) -> DataFrame:
    """Symbols passing every given inclusive bound, on raw snapshot values.

    NULL counts as 0, except that a NULL P/E fails ``max_pe``.
    """
    df = with_listing(listings, facts)
    cond = F.lit(True)
    if min_market_cap is not None:
        cond = cond & (F.coalesce(F.col("market_cap").cast("double"), F.lit(0.0)) >= min_market_cap)
    if max_pe is not None:
        cond = cond & F.col("trailing_pe").isNotNull() & (F.col("trailing_pe") <= max_pe)
    if min_dividend_yield is not None:
        cond = cond & (F.coalesce(F.col("dividend_yield"), F.lit(0.0)) >= min_dividend_yield)
    if min_roe is not None:
        cond = cond & (F.coalesce(F.col("roe"), F.lit(0.0)) >= min_roe)
    if sector is not None:
        cond = cond & (F.col("sector") == sector)
    return df.filter(cond).select("symbol", "sector", "market_cap", "trailing_pe", "dividend_yield", "roe")


def pct_if_fraction(c: str) -> F.Column:
    """Yields arrive as fractions or, for some rows, already in percent."""
    return F.when(F.col(c) < 1, F.col(c) * 100).otherwise(F.col(c))


def reit_metrics(listings: DataFrame, facts: DataFrame) -> DataFrame:
    df = with_listing(listings, facts, "real_estate")
    ffo = F.coalesce(F.round(1.35 * safe_div(F.col("net_income").cast("double"), F.col("shares_outstanding").cast("double")), 2), F.lit(0.0))
    beta = F.coalesce(F.col("beta"), F.lit(1.0))
    return df.select(
        "symbol",
        F.coalesce(F.col("subsector"), F.lit("Diversified")).alias("subsector"),
        pct_if_fraction("dividend_yield").alias("dividend_yield_pct"),
        pct_if_fraction("trailing_dividend_yield").alias("trailing_yield_pct"),
        ffo.alias("ffo_per_share"),
        F.when(beta > 1.2, "High").when(beta > 0.8, "Moderate").otherwise("Low").alias("rate_sensitivity"),
    )


def financial_metrics(listings: DataFrame, facts: DataFrame) -> DataFrame:
    df = with_listing(listings, facts, "financial")
    kind = F.col("industry")
    bank, payments, manager = kind == "bank", kind == "payments", kind == "asset_manager"
    return df.select(
        "symbol",
        kind.alias("company_type"),
        (F.col("roe") * 100).alias("roe_pct"),
        (F.col("roa") * 100).alias("roa_pct"),
        (F.col("profit_margin") * 100).alias("profit_margin_pct"),
        (F.col("dividend_yield") * 100).alias("dividend_yield_pct"),
        F.when(bank, F.round(350 * F.col("profit_margin"), 2)).alias("nim_proxy"),
        F.when(bank, F.when(F.col("operating_margin") > 0, F.round(100 * (1 - F.col("operating_margin")), 2)).otherwise(0.0)).alias("efficiency"),
        F.when(bank, F.lit(13.0)).alias("tier1"),
        F.when(payments, F.col("operating_margin") * 100).alias("operating_margin_pct"),
        F.when(payments, F.col("revenue_growth") * 100).alias("revenue_growth_pct"),
        F.when(manager, F.round(37 * F.col("market_cap") / 1e9, 2)).alias("aum_proxy"),
    )


def sector_fundamentals(listings: DataFrame, facts: DataFrame) -> DataFrame:
    """Per symbol: sector, real-estate trailing yield in percent, financials' P/B."""
    df = with_listing(listings, facts)
    return df.select(
        "symbol",
        "sector",
        F.when(F.col("sector") == "real_estate", pct_if_fraction("trailing_dividend_yield")).alias("trailing_yield_pct"),
        F.when(F.col("sector") == "financial", F.col("price_to_book")).alias("price_to_book"),
    )
