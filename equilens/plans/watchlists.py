"""Watch-list jobs: current lists, quotes of watched symbols, candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equilens.operators import watchlists as wl
from equilens.plans.common import bars
from equilens.session import read_table


def current_watchlists(spark: SparkSession, root: str) -> DataFrame:
    return wl.current_watchlists(read_table(spark, root, "watch_events"))


def watchlist_quotes(spark: SparkSession, root: str, first: int = 10) -> DataFrame:
    return wl.watchlist_quotes(current_watchlists(spark, root), bars(spark, root), read_table(spark, root, "listings"), first)


def watchlist_candidates(spark: SparkSession, root: str) -> DataFrame:
    return wl.watchlist_candidates(current_watchlists(spark, root), read_table(spark, root, "listings"))
