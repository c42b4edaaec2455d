"""Tree of the openings that conversations share.

Every distinct sequence of first turns is a node.  The tree tells where a cache
of computed prefixes saves most: how many conversations pass through a node, how
many of its branches end, and how many bytes of text would be computed once
instead of for every conversation.

A node is known by a digest of its turns.  Its totals are summed over its
subtree in shards of bounded size: each shard holds some conversations, gives
every prefix in them a slot of a minimal perfect hash, scatters the nodes' own
figures into flat arrays and adds them up through the parents' slots, deepest
first.  A figure is entered in one shard only, that of the node's smallest
conversation, whose path leads up to the root; so the shards' sums add up to
those of the whole tree, and a common opening burdens no single task.

Edge cases: null roles and texts are empty; turns are ordered by number (null
first), then role and text; repeated rows are turns of their own; conversations
without turns belong to the root; rows without a conversation id are left out;
other columns are ignored; without any conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.llm.store import stored
from equilens.llm.words import mix

# Rows that a shard holds in memory, and turns after which a conversation continues in another one.
SHARD_ROWS = 1_000_000
SEGMENT = 4096

NODE = ["high", "low"]
PARENT = ["parent_high", "parent_low"]
PREFIX = "conv_id long, depth int, high long, low long, parent_high long, parent_low long, bytes long, last boolean"


class SlotTable:
    """Minimal perfect hash of distinct 128-bit keys to the numbers from 0 up.

    Keys that no other key meets in a table of bits take their slots there; the
    rest go on to the next, smaller table.  Each slot keeps its key, so a key
    that was never entered is told apart.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, taken = np.arange(len(high)), 0
        while len(rest):
            place = self._place(high[rest], low[rest], len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            self.levels.append((alone, taken - 1 + np.cumsum(alone)))
            taken += int(alone.sum())
            rest = rest[~alone[place]]
        by_slot = np.argsort(self._slots(high, low))
        self.high, self.low = high[by_slot], low[by_slot]

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
        return (mix(mix(high.view(np.uint64) + seed) ^ low.view(np.uint64)) % np.uint64(size)).astype(np.int64)

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        out, rest = np.full(len(high), -1), np.arange(len(high))
        for level, (alone, slots) in enumerate(self.levels):
            place = self._place(high[rest], low[rest], level, len(alone))
            out[rest[alone[place]]] = slots[place[alone[place]]]
            rest = rest[~alone[place]]
        return out

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slots of the keys, -1 for keys that are not in the table."""
        out = self._slots(high, low)
        known = out >= 0
        known[known] = (self.high[out[known]] == high[known]) & (self.low[out[known]] == low[known])
        return np.where(known, out, -1)


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included, with the
    digests of the prefix and of its parent."""

    def text(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(""))

    ids = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct()
    starts = ids.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("long"), text("role").alias("role"), text("text").alias("text"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in PREFIX.split(", ")]
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.bool_()]
        state, node, depth, held = hashlib.blake2b(digest_size=16), (0, 0), 0, []

        def batch_of(done: list) -> pa.RecordBatch:
            columns = zip(*done, strict=True) if done else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for conv, is_turn, role, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
                parent, size = (None, None), 0
                if is_turn:
                    parent = node
                    held[-1][-1] = False
                    role, said = role.encode(), said.encode()
                    size, depth = len(said), depth + 1
                    state.update(b"%d %d " % (len(role), size) + role + said)
                else:
                    state, depth = hashlib.blake2b(digest_size=16), 0
                digest = state.digest()
                node = int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)
                held.append([conv, depth, *node, *parent, size, True])
            yield batch_of(held[:-1])
            held = held[-1:]  # whether it is the last turn shows in the next batch
        yield batch_of(held)

    ordered = starts.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return ordered.mapInArrow(chain, PREFIX)


def subtree_sums(rows: DataFrame, shards: int) -> DataFrame:
    """Sum ``saved`` and ``leaves`` of ``rows`` over the subtree of every node.

    ``rows`` holds the prefixes of whole conversations, with each node's own
    figures in one of its rows and 0 in the others.
    """
    segment = F.floor(F.col("depth") / SEGMENT)
    # What lies below a segment of a long conversation is entered again at the segment's end.
    deeper = Window.partitionBy("conv_id").orderBy(F.col("segment").desc()).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", segment.alias("segment")).agg(
        F.max_by(F.struct("depth", *NODE, *PARENT), "depth").alias("end"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")
    )
    below = parts.select("conv_id", "end.*", F.sum("saved").over(deeper).alias("saved"), F.sum("leaves").over(deeper).alias("leaves"))
    entered = rows.select(below.columns).unionByName(below.filter("saved IS NOT NULL"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)

        def column(name: str) -> np.ndarray:
            return table.column(name).combine_chunks().fill_null(0).to_numpy(zero_copy_only=False)

        high, low, depth = column("high"), column("low"), column("depth")
        order = np.lexsort((low, high))
        distinct = order[np.concatenate([[True], (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)])]
        nodes = SlotTable(high[distinct], low[distinct])
        slots = nodes.slots(high, low)
        sums = [np.zeros(len(distinct), np.int64) for _ in range(2)]
        for total, name in zip(sums, ("saved", "leaves"), strict=True):
            np.add.at(total, slots, column(name))
        at = slots[distinct]
        depths, parents = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
        depths[at] = depth[distinct]
        parents[at] = nodes.slots(column("parent_high")[distinct], column("parent_low")[distinct])
        parents[depths % SEGMENT == 0] = -1
        deepest_first = np.argsort(-depths, kind="stable")
        for level in np.split(deepest_first, np.flatnonzero(np.diff(depths[deepest_first])) + 1):
            level = level[parents[level] >= 0]
            for total in sums:
                np.add.at(total, parents[level], total[level])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (nodes.high, nodes.low, *sums)], names=[*NODE, "saved", "leaves"])

    dealt = entered.repartition(shards, F.col("conv_id"), segment).drop("conv_id")
    found = dealt.mapInArrow(add_up, "high long, low long, saved long, leaves long")
    return found.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))


def ending_members(paths: DataFrame) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids in
    ascending order, hashed as a sorted stream."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=[*NODE, "ends_sha256"])

        for batch in batches:
            for high, low, conv in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id")), strict=True):
                if node == (high, low):
                    state.update(b",%d" % conv)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (high, low), hashlib.sha256(b"%d" % conv)
            yield rows()
            done = []
        if node:
            done.append((*node, state.hexdigest()))
        yield rows()

    ends = paths.filter("last").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ends.mapInArrow(digest, "high long, low long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree over ``turns`` (conv_id, turn, role, text).

    ``conversations`` names conversations by ``conv_id``, among them those
    without turns; by default they are those of ``turns``.  A node is named by
    its smallest conversation and its depth.  ``saved_tokens`` counts bytes, the
    tokens of a byte vocabulary.
    """
    paths = stored(prefixes(turns, turns if conversations is None else conversations), "prefixes")
    nodes = stored(
        paths.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("last").alias("leaf"),
            *[F.first(c).alias(c) for c in ("depth", *PARENT, "bytes")],
        ),
        "prefix-nodes",
    )
    own = nodes.select(*NODE, "conv_id", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), F.col("leaf").cast("long").alias("leaves"))
    rows = paths.join(own, [*NODE, "conv_id"], "left").fillna(0, ["saved", "leaves"])
    sums = subtree_sums(rows, -(-paths.count() // SHARD_ROWS) or 1)
    children = nodes.filter("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(sums, NODE).join(children, NODE, "left").join(ending_members(paths), NODE, "left").join(parents, PARENT, "left")
    return full.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
