"""Exact nearest neighbours by inner product with a Voronoi join.

Pivots divide the space into cells.  For every cell of queries, the candidates'
distances to the pivots bound how far its nearest neighbours can be, and a
candidate goes only to the cells that it can matter to.  There it streams past
the cell's queries, each of which keeps its best.

An extra coordinate makes all candidates equally long; the order by distance is
then the order by inner product.

Edge cases: vectors that are null or hold null or non-finite components take no
part; vectors of different lengths are not compared; ties go to the smaller id;
repeated rows are candidates each, but a row is never its own neighbour; with
fewer candidates than asked for, all are returned; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from equilens.llm.store import stored
from equilens.llm.vectors import PIVOTS, blocks, distances, matrix, pick_pivots, unpack, usable
from equilens.session import read_table

# Rows of a block, as it is sent and as it is multiplied.
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 2048
# A task holds at most about so many bytes of query vectors; a cell with more queries is split.
GROUP_BYTES = 1 << 23
# Candidates are dealt to one task for every so many rows of the table.
SLICE_ROWS = 1 << 18


class _Best:
    """The k best candidates of each query of a block, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self.ids, self.points, self.k = ids, points, k
        self.rows, self.found, self.scores = (np.empty(0, np.int64) for _ in range(3))
        # The k-th best score and id of every row, which a candidate must beat.
        self.none = np.array(np.iinfo(np.int64).min).astype(points.dtype)
        self.least = np.full(len(ids), self.none)
        self.last = np.full(len(ids), np.iinfo(np.int64).max)

    def meet(self, ids: np.ndarray, points: np.ndarray) -> None:
        scores = self.points @ points.T
        scores[self.ids[:, None] == ids] = self.none
        least = self.least
        if (least == self.none).any() and len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        rows, columns = np.nonzero((scores >= least[:, None]) & (scores > self.none))
        values, found = scores[rows, columns].astype(np.int64), ids[columns]
        better = (values > self.least[rows]) | (found < self.last[rows])
        if not better.any():
            return
        rows = np.concatenate([self.rows, rows[better]])
        found = np.concatenate([self.found, found[better]])
        values = np.concatenate([self.scores, values[better]])
        order = np.lexsort((found, -values, rows))
        rows, found, values = rows[order], found[order], values[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        full = place == self.k - 1
        self.least[rows[full]], self.last[rows[full]] = values[full], found[full]
        best = place < self.k
        self.rows, self.found, self.scores = rows[best], found[best], values[best]

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.rows]), pa.array(self.found), pa.array(self.scores)], names=["query_id", "id", "score"])


def nearest_by_product(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of every query with the other rows.

    ``rows`` holds ``id``, ``vector`` (whole numbers as array<double>) and
    ``is_query``; the products must fit a long.  Returns ``query_id, rank, id,
    score``.
    """
    rows = stored(rows.select("id", "vector", "is_query").filter(usable(F.col("vector"))), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    shapes = rows.groupBy(F.size("vector").alias("length")).agg(
        F.max(square).alias("longest"), F.max(F.array_max(F.transform("vector", F.abs))).alias("peak"), F.count("*").alias("n_rows")
    )
    # One row per length of vectors.
    found = [_nearest_of_length(rows.filter(F.size("vector") == shape["length"]), k, shape) for shape in shapes.collect()]
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = reduce(DataFrame.unionAll, found)
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _nearest_of_length(rows: DataFrame, k: int, shape: Row) -> DataFrame:
    """Each query's best candidates among ``rows``, k from every task that it met."""
    longest, peak = shape["longest"], shape["peak"]
    # Vectors travel in the narrowest type that holds them, and are multiplied in
    # the fastest one that adds such products exactly.
    sent = next(kind for kind, most in (("<i2", 2**15), ("<i4", 2**31), ("<i8", np.inf)) if peak < most)
    reach_of_sum = shape["length"] * peak * peak
    exact = np.float32 if reach_of_sum < 2**24 else np.float64 if reach_of_sum < 2**53 else np.int64
    plain = pick_pivots(rows, PIVOTS)
    pivots = np.column_stack([plain, np.sqrt(np.maximum(longest - (plain**2).sum(1), 0))])
    # Distances are only used for bounds, which this keeps on the safe side.
    slack = 1e-6 * (1 + float(np.sqrt(longest)))

    def placed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        points = matrix(batch["vector"])
        ids, asks = batch["id"].to_numpy(zero_copy_only=False), batch["is_query"].to_numpy(zero_copy_only=False).astype(bool)
        rest = np.sqrt(np.maximum(longest - (points**2).sum(1), 0))
        as_candidate = distances(np.column_stack([points, rest]), pivots)
        as_query = distances(np.column_stack([points[asks], np.zeros(asks.sum())]), pivots)
        return ids, points, asks, as_candidate, as_query

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, asked_here, reach, near = [], [], [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            _, _, _, candidate, query = placed(batch)
            home, asked = candidate.argmin(1), query.argmin(1)
            for cell in range(len(pivots)):
                own = query[asked == cell, cell]
                cells.append(cell)
                asked_here.append(len(own))
                reach.append(float(own.max()) if len(own) else None)
                near.append(np.sort(candidate[home == cell, cell])[: k + 1].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(asked_here, pa.int64()), pa.array(reach, pa.float64()), pa.array(near, pa.list_(pa.float64()))], names=["cell", "asked", "reach", "near"])

    parts = rows.mapInArrow(summarise, "cell long, asked long, reach double, near array<double>")
    closest = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1)
    # One row per pivot.
    summary = parts.groupBy("cell").agg(F.sum("asked").alias("asked"), F.max("reach").alias("reach"), closest.alias("near")).collect()
    between = distances(pivots, pivots)
    reach = np.full(len(pivots), -np.inf)
    groups = np.zeros(len(pivots), int)
    for row in summary:
        groups[row["cell"]] = -(-row["asked"] * shape["length"] * np.dtype(sent).itemsize // GROUP_BYTES)
        if row["reach"] is not None:
            reach[row["cell"]] = row["reach"]
    # k others are certainly this near to every query of a cell (one more, as a query may be among them).
    bound = np.full(len(pivots), np.inf)
    for cell in range(len(pivots)):
        known = sorted(reach[cell] + between[cell, row["cell"]] + d for row in summary for d in row["near"])
        if len(known) > k:
            bound[cell] = known[k]
    limit = np.where(np.isfinite(reach), bound + reach + slack, -np.inf)

    slices = -(-shape["n_rows"] // SLICE_ROWS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["cell", "group", "slice", "candidates", "ids", "points"]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, points, asks, candidate, query = placed(batch)
            whole, home, first = points.astype(sent), query.argmin(1), int(ids[0])
            for cell in np.flatnonzero(groups):
                mine = np.flatnonzero(asks)[home == cell]
                turn = (np.arange(len(mine)) + first) % groups[cell]
                out = []
                for group in range(groups[cell]):
                    part = mine[turn == group]
                    for packed in blocks(ids[part], whole[part], QUERY_BLOCK):
                        out += [(cell, group, s, False, *packed) for s in range(slices)]
                near = candidate[:, cell] <= limit[cell]
                for n, packed in enumerate(blocks(ids[near], whole[near], CANDIDATE_BLOCK)):
                    out += [(cell, group, (n + first) % slices, True, *packed) for group in range(groups[cell])]
                columns = list(zip(*out, strict=True)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, asked, waiting = None, [], []

        def gather() -> None:
            """Join the small blocks of queries that came from different tasks."""
            if waiting:
                ids, points = (np.concatenate(x) for x in zip(*waiting, strict=True))
                asked.extend(_Best(ids[at : at + QUERY_BLOCK], points[at : at + QUERY_BLOCK].astype(exact), k) for at in range(0, len(ids), QUERY_BLOCK))
                waiting.clear()

        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in ("cell", "group", "slice", "candidates")), strict=True)
            for n, (*here, candidates) in enumerate(keys):
                if here != place:
                    yield from (block.result() for block in asked)
                    place, asked, waiting = here, [], []
                ids, points = unpack(batch["ids"][n].as_buffer(), batch["points"][n].as_buffer(), sent)
                if not candidates:
                    # A copy, as the batch's memory is used again.
                    waiting.append((ids.copy(), points.copy()))
                    continue
                gather()
                points = points.astype(exact)
                for block in asked:
                    block.meet(ids, points)
        yield from (block.result() for block in asked)

    dealt = rows.mapInArrow(deal, "cell int, group int, slice int, candidates boolean, ids binary, points binary")
    keys = ["cell", "group", "slice"]
    # The queries of a task come first, then the candidates stream past them.
    met = dealt.repartition(max(1, int(groups.sum()) * slices), *keys).sortWithinPartitions(*keys, "candidates")
    return met.mapInArrow(solve, "query_id long, id long, score long")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all ``embeddings``."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    table = read_table(spark, root, "embeddings").filter(usable(F.col("embedding")))
    rows = table.select(F.col("vec_id").alias("id"), scaled.alias("vector"), (F.col("vec_id") % 50 == 0).alias("is_query"))
    return nearest_by_product(rows, 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
