"""Near-duplicate vectors: exact threshold pairs with cover trees.

Vectors are compared within their group only.  Identical vectors are merged
first.  The rest is divided by pivots; a vector also visits the cells whose
covering radius leaves room for a partner.  Within a cell, blocks of vectors
carry a cover tree each: nested levels of centres whose radii halve.  Two trees
are walked together, and a pair of nodes is dropped as soon as its centres are
too far apart for any of their vectors to be linked.

Edge cases: vectors that are null or zero, or hold null or non-finite
components, and vectors without a group have no links; nor have vectors of
different length with each other; repeated rows are linked with each other; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.components import connected_components
from equilens.llm.store import stored
from equilens.llm.vectors import distances, matrix, pick_pivots, unpack, usable
from equilens.session import read_table

LEAST_COSINE = 0.93
BLOCK = 1024
# A cell's vectors are dealt to so many tasks.
SLICES = 4
FIRST_RADIUS = 1.0
# Vectors that point the same way are never told apart by a smaller radius.
LEAST_RADIUS = 1e-6


class CoverTree:
    """Levels of centres over one block; level radii halve from top to bottom."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, points: np.ndarray):
        self.ids, self.copies, self.points = ids, copies, points
        self.norms = np.sqrt((points**2).sum(1))
        self.unit = points / self.norms[:, None]
        apart = distances(self.unit, self.unit)
        # Each level: centres, the covering radius of each, and each point's centre.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        radius, nodes = FIRST_RADIUS, np.zeros(len(ids), np.int64)
        while radius > LEAST_RADIUS and len(centres := self._net(apart, nodes, radius)[0]) <= len(ids) // 2:
            centres, nodes = self._net(apart, nodes, radius)
            reach = np.zeros(len(centres))
            np.maximum.at(reach, nodes, apart[centres[nodes], np.arange(len(ids))])
            self.levels.append((centres, reach, nodes))
            radius /= 2

    @staticmethod
    def _net(apart: np.ndarray, above: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Centres such that each point has one within ``radius`` in its own node of the level above."""
        nodes, centres = np.full(len(apart), -1), []
        free = np.arange(len(apart))
        while len(free):
            centre = free[0]
            covered = (apart[centre, free] <= radius) & (above[free] == above[centre])
            covered[0] = True
            nodes[free[covered]] = len(centres)
            centres.append(centre)
            free = free[~covered]
        return np.array(centres), nodes


def linked(a: CoverTree, b: CoverTree, least: float) -> np.ndarray:
    """Which vectors of two blocks have at least the cosine ``least``."""
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    near = np.ones((len(a.ids), len(b.ids)), bool)
    for (centres_a, radius_a, nodes_a), (centres_b, radius_b, nodes_b) in zip(a.levels, b.levels, strict=False):
        apart = distances(a.unit[centres_a], b.unit[centres_b])
        keep = apart <= radius_a[:, None] + radius_b + reach
        if not keep.any():
            return np.zeros_like(near)
        near &= keep[nodes_a][:, nodes_b]
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    found = np.zeros_like(near)
    if len(rows):
        cosines = a.points[rows] @ b.points[columns].T / a.norms[rows, None] / b.norms[columns]
        found[np.ix_(rows, columns)] = cosines >= least
    return found


def _forest(found: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what ``found`` connects, at most one for each vector."""
    none = np.iinfo(np.int64).max
    root_a, root_b = np.where(found.any(1), a, none), np.where(found.any(0), b, none)
    while True:
        new_a = np.minimum(root_a, np.where(found, root_b, none).min(1))
        new_b = np.minimum(root_b, np.where(found, new_a[:, None], none).min(0))
        if (new_a == root_a).all() and (new_b == root_b).all():
            break
        root_a, root_b = new_a, new_b
    nodes, roots = np.concatenate([a, b]), np.concatenate([root_a, root_b])
    keep = (roots != none) & (roots != nodes)
    return nodes[keep], roots[keep]


def link_vectors(rows: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Per row of ``id, vector, group``: id, n_links, component_id.

    Links join vectors of one group whose cosine is at least ``least``.  All
    links are counted, but only enough of them are kept to connect components.
    """
    real = usable(F.col("vector")) & F.col("group").isNotNull()
    nonzero = F.exists("vector", lambda x: x != 0)
    keyed = rows.select("id", "group", "vector", F.coalesce(real & nonzero, F.lit(False)).alias("real")).withColumns(
        {"k1": F.xxhash64(F.lit(1), "vector"), "k2": F.xxhash64(F.lit(2), "vector")}
    )
    same = ["group", "k1", "k2"]
    copies = keyed.filter("real").groupBy(*same).agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = stored(copies.withColumn("length", F.size("vector")), "distinct-vectors")
    links, edges = [], []
    # Nearly always one length.
    for (length,) in distinct.select("length").distinct().collect():
        found = _find_links(distinct.filter(F.col("length") == length), least)
        links.append(found.filter("root IS NULL").select("node", "links"))
        edges.append(found.filter("root IS NOT NULL").select("node", "root"))
    if not links:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    all_links, all_edges = links[0], edges[0]
    for more_links, more_edges in zip(links[1:], edges[1:], strict=True):
        all_links, all_edges = all_links.union(more_links), all_edges.union(more_edges)
    counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = distinct.select(*same, F.col("first_id").alias("node"), "copies").join(counts, "node", "left")
    groups = groups.join(connected_components(all_edges), "node", "left")
    groups = groups.select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    members = keyed.filter("real").select("id", *same).join(groups, same).select("id", "n_links", "component_id")
    alone = keyed.filter("NOT real").select("id", F.lit(0).cast("long"), "id")
    return members.union(alone)


def _find_links(distinct: DataFrame, least: float) -> DataFrame:
    """Link counts (root null) and connecting edges between distinct vectors."""
    points = distinct.select("group", F.col("first_id").alias("id"), "copies", "vector")
    raw = pick_pivots(points)
    pivots = raw / np.sqrt((raw**2).sum(1))[:, None]
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6

    def to_pivots(batch: pa.RecordBatch) -> np.ndarray:
        vectors = matrix(batch["vector"])
        return distances(vectors / np.sqrt((vectors**2).sum(1))[:, None], pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radius = np.zeros(len(pivots))
        for batch in batches:
            if batch.num_rows:
                apart = to_pivots(batch)
                np.maximum.at(radius, apart.argmin(1), apart.min(1))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pivots)), pa.int32()), pa.array(radius)], names=["cell", "radius"])

    radii = points.mapInArrow(measure, "cell int, radius double").groupBy("cell").agg(F.max("radius")).collect()
    radius = np.array([r for _, r in sorted(map(tuple, radii))])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = to_pivots(batch)
            home = apart.argmin(1)
            # A pair from two cells meets in the one with the smaller number.
            there = (apart <= radius + reach) & (np.arange(len(pivots)) < home[:, None])
            there[np.arange(len(home)), home] = True
            row, cell = np.nonzero(there)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)], names=[*taken.schema.names, "cell", "home"])

    visits = points.mapInArrow(visit, "group {}, id long, copies long, vector array<{}>, cell int, home boolean".format(
        points.schema["group"].dataType.simpleString(), points.schema["vector"].dataType.elementType.simpleString()))
    slot = F.pmod(F.xxhash64("id"), F.lit(SLICES))
    placed = visits.withColumn("slot", slot).repartition("group", "cell", "slot").sortWithinPartitions("group", "cell", "slot", "home", "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, copies, vectors = None, [], [], []

        def block() -> pa.RecordBatch:
            group, cell, home = key
            whole = [np.array(ids, "<i8").tobytes(), np.array(copies, "<i8").tobytes(), np.array(vectors, np.float64).tobytes()]
            columns = [pa.array([group], types), pa.array([cell], pa.int32()), pa.array([home]), pa.array([ids[0]], pa.int64()), *(pa.array([w], pa.binary()) for w in whole)]
            return pa.RecordBatch.from_arrays(columns, names=["group", "cell", "home", "block", "ids", "copies", "points"])

        for batch in batches:
            types = batch["group"].type
            points = matrix(batch["vector"]) if batch.num_rows else []
            for n, row in enumerate(zip(*(batch[c].to_pylist() for c in ("group", "cell", "home", "id", "copies")), strict=True)):
                if row[:3] != key or len(ids) == BLOCK:
                    if ids:
                        yield block()
                    key, ids, copies, vectors = row[:3], [], [], []
                ids.append(row[3])
                copies.append(row[4])
                vectors.append(points[n])
        if ids:
            yield block()

    kind = points.schema["group"].dataType.simpleString()
    packed = stored(placed.mapInArrow(pack, f"group {kind}, cell int, home boolean, block long, ids binary, copies binary, points binary"), "vector-blocks")
    left = packed.filter("home").select("group", "cell", *[F.col(c).alias(f"a_{c}") for c in ("block", "ids", "copies", "points")])
    pairs = left.join(packed, ["group", "cell"]).filter("NOT home OR a_block <= block")
    pairs = pairs.select("a_ids", "a_copies", "a_points", "ids", "copies", "points")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[bytes, CoverTree] = {}

        def tree(ids: bytes, copies: bytes, points: bytes) -> CoverTree:
            if ids not in trees:
                if len(trees) >= 16:
                    trees.pop(next(iter(trees)))
                numbers, vectors = unpack(ids, points)
                trees[ids] = CoverTree(numbers, np.frombuffer(copies, "<i8"), vectors)
            return trees[ids]

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b = tree(*row[:3]), tree(*row[3:])
                found = linked(a, b, least)
                if a is b:
                    np.fill_diagonal(found, False)
                if not found.any():
                    continue
                nodes, counts = a.ids, found @ b.copies
                if a is not b:
                    nodes, counts = np.concatenate([nodes, b.ids]), np.concatenate([counts, a.copies @ found])
                some = counts > 0
                ends, roots = _forest(found, a.ids, b.ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([nodes[some], ends])),
                        pa.array(np.concatenate([counts[some], np.zeros(len(ends), np.int64)])),
                        pa.concat_arrays([pa.nulls(int(some.sum()), pa.int64()), pa.array(roots, pa.int64())]),
                    ],
                    names=["node", "links", "root"],
                )

    return stored(pairs.mapInArrow(solve, "node long, links long, root long"), "vector-links")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link all ``embeddings`` of equal label and keep the first of each component."""
    table = read_table(spark, root, "embeddings")
    found = link_vectors(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.col("label").alias("group")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
