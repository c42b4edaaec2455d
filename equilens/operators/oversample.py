"""Minority oversampling (SMOTE) with exact nearest neighbours, distributed.

Every class is levelled to the largest: each real row seeds a fixed number
of synthetic rows (spread evenly by a distributed per-class index), and each
synthetic row lies on the segment between its seed and one of the seed's
five nearest same-class neighbours.

Neighbours are found exactly without comparing all pairs: rows are placed in
grid cells of width r over (up to) three feature axes; a seed is joined with
the 3^g cells around its own, and any row within Euclidean distance r is
guaranteed to be among them.  Seeds with fewer than k neighbours inside r
retry with r doubled.  The first r follows the rows' density: it is the usual
distance of a k-th neighbour, measured for a few seeds against all rows.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _distance(a: Column, b: Column, size: int) -> Column:
    return F.sqrt(sum(((a[i] - b[i]) * (a[i] - b[i]) for i in range(size)), F.lit(0.0)))


def usual_reach(seeds: DataFrame, pool: DataFrame, label: str, size: int, k: int, measured: int = 50) -> float | None:
    """How far the k-th nearest row of its class is for most seeds, judged by ``measured`` of them."""
    some = seeds.orderBy(F.xxhash64("_id"), "_id").limit(measured).select(F.col("_id").alias("_seed"), label, F.col("_f").alias("_sf"))
    near = F.broadcast(some).join(pool, label).filter("_id != _seed")
    # The k smallest of each task's k smallest are the k smallest.
    rank = F.row_number().over(Window.partitionBy("_seed", "_task").orderBy("_d"))
    each = near.select("_seed", _distance(F.col("_sf"), F.col("_f"), size).alias("_d"), F.spark_partition_id().alias("_task"))
    kth = each.withColumn("_rk", rank).filter(F.col("_rk") <= k).groupBy("_seed").agg(F.get(F.array_sort(F.collect_list("_d")), F.lit(k - 1)).alias("_kth"))
    return kth.filter("_kth > 0").agg(F.percentile("_kth", 0.75)).first()[0]


def class_index(rows: DataFrame, label: str, order: list[str], buckets: int = 64) -> DataFrame:
    """A 0-based index of each row within its class, computed without a
    single-task window: rows are numbered inside hash buckets and each bucket
    is offset by the sizes of the buckets before it."""
    b = rows.withColumn("_b", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    local = F.row_number().over(Window.partitionBy(label, "_b").orderBy(*order)) - 1
    b = b.withColumn("_local", local)
    sizes = b.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select(label, "_b", F.coalesce("_off", F.lit(0)).alias("_off"))
    return b.join(F.broadcast(offsets), [label, "_b"]).withColumn("_idx", F.col("_off") + F.col("_local")).drop("_b", "_local", "_off")


def nearest_neighbours(seeds: DataFrame, pool: DataFrame, label: str, k: int = 5, radius: float | None = None) -> DataFrame:
    """Exact k nearest same-class neighbours of each seed.

    ``seeds`` and ``pool`` carry ``_id``, ``label`` and ``_f`` (array of
    doubles).  Returns (_id, _nn_f array of k arrays) ordered by distance,
    then neighbour id; classes with fewer than k + 1 rows give fewer.
    ``radius`` is where the search begins; it changes the work, not the result.
    """
    first = pool.select(F.size("_f")).first()
    size = first[0] if first else 0
    dims = 3

    def axes(width: float) -> list[Column]:
        return [F.floor(F.col("_f")[i] / F.lit(width)) for i in range(dims)]

    found = None
    remaining = seeds
    class_sizes = pool.groupBy(label).agg(F.count(F.lit(1)).alias("_cn"))
    remaining = remaining.join(F.broadcast(class_sizes.filter(F.col("_cn") > 1)), label, "left_semi")
    r = radius or usual_reach(remaining, pool, label, size, k) or 0.5
    while True:
        offsets = [list(o) for o in itertools.product([-1, 0, 1], repeat=dims)]
        cell_pool = pool.select(label, F.col("_id").alias("_nid"), F.col("_f").alias("_nf"), F.array(*axes(r)).alias("_cell"))
        around = remaining.select(
            "_id", label, "_f",
            F.explode(F.array(*[F.array(*[c + F.lit(o) for c, o in zip(axes(r), off)]) for off in offsets])).alias("_cell"),
        )
        pairs = around.join(cell_pool, [label, "_cell"]).filter(F.col("_nid") != F.col("_id"))
        pairs = pairs.withColumn("_d", _distance(F.col("_f"), F.col("_nf"), size)).filter(F.col("_d") <= r)
        w = Window.partitionBy("_id").orderBy("_d", "_nid")
        top = pairs.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
        got = top.groupBy("_id", label).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_d", "_nid", "_nf"))), lambda s: s["_nf"]).alias("_nn_f")
        )
        got = got.join(F.broadcast(class_sizes), label).withColumn("_need", F.least(F.lit(k), F.col("_cn") - 1))
        done = got.filter(F.size("_nn_f") >= F.col("_need")).select("_id", "_nn_f").checkpoint()
        found = done if found is None else found.unionByName(done)
        remaining = remaining.join(done.select("_id"), "_id", "left_anti").checkpoint()
        if remaining.isEmpty():
            break
        r *= 2
    return found


def oversample(rows: DataFrame, label: str = "label", key: list[str] | None = None, k: int = 5, seed: int = 42) -> DataFrame:
    """Original rows plus synthetic ones so every class has as many rows as the largest.

    ``rows`` carries ``key`` columns, ``label`` and ``features`` (array of
    scaled doubles).  Output: key..., label, synthetic, features.
    """
    key = key or ["symbol", "trade_date"]
    base = rows.select(*key, label, "features").withColumn("_id", F.xxhash64(*key))
    counts = base.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    target = counts.select(F.max("_n")).scalar()
    plan = counts.withColumn("_need", target - F.col("_n"))
    indexed = class_index(base, label, key).join(F.broadcast(plan), label)
    # Seed s makes floor(need / n) rows, plus one if s < need mod n.
    per_seed = F.floor(F.col("_need") / F.col("_n")) + F.when(F.col("_idx") < F.pmod(F.col("_need"), F.col("_n")), 1).otherwise(0)
    seeds = indexed.withColumn("_m", per_seed.cast("int")).filter(F.col("_m") > 0).checkpoint()
    nn = nearest_neighbours(
        seeds.select("_id", label, F.col("features").alias("_f")),
        base.select("_id", label, F.col("features").alias("_f")),
        label, k,
    )
    made = seeds.join(nn, "_id", "left").select(
        *key, label, "features", "_id", "_nn_f", F.explode(F.sequence(F.lit(0), F.col("_m") - 1)).alias("_t")
    )
    h = F.xxhash64(F.col("_id"), F.col("_t"), F.lit(seed))
    pick = F.pmod(h, F.greatest(F.size("_nn_f"), F.lit(1))).cast("int")
    u = F.pmod(F.xxhash64(F.col("_id"), F.col("_t"), F.lit(seed + 1)), F.lit(1_000_000)) / 1_000_000.0
    nb = F.element_at(F.col("_nn_f"), pick + 1)
    synth = made.select(
        *key, label, F.lit(True).alias("synthetic"),
        F.when(F.size("_nn_f") > 0, F.zip_with("features", nb, lambda x, y: x + u * (y - x))).otherwise(F.col("features")).alias("features"),
    )
    originals = rows.select(*key, label, F.lit(False).alias("synthetic"), "features")
    return originals.unionByName(synth)
