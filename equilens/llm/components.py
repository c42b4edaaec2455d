"""Connected components of an edge table, found by alternating star operations.

Each round links every node's neighbours to the smallest of them, first the
larger ones, then the smaller ones.  Components become stars around their
smallest node after a number of rounds that grows with the logarithm of their
size.  A node with very many neighbours is only ever aggregated and joined, so
Spark can combine it map-side and split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.store import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the smallest node that they are connected with.

    ``edges`` holds two long columns, in any order and with repeats; loops and
    nulls are ignored.  Returns ``node, component`` for every node that isn't
    its component's smallest.
    """
    a, b = edges.columns
    now = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    now = stored(now, "edges")
    before, mark = None, _fingerprint(now)
    while mark != before:
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(now.select(F.col("lo"), F.col("hi")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        nearest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(nearest, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        now = stored(small.union(nearest).distinct(), "edges")
        before, mark = mark, _fingerprint(now)
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
