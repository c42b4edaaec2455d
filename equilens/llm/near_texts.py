"""Near-duplicate texts: an exact Jaccard join on word n-grams.

A text is its set of distinct word n-grams.  In one order for all texts, rare
n-grams first, two similar sets must share one of their first n-grams.  So only
those prefixes are dealt out by n-gram, and texts that meet there are compared
by length and position, then by how their n-grams spread over hash bins (what is
left outside the prefixes cannot agree better than the bins do), and at last
exactly, once per pair.

A large group of near copies would make all pairs of itself.  Therefore texts are
first compared with a few others in each n-gram's list only.  What that links is
one component already, and the last pass, over all pairs, leaves out those within
a component.  No link between components is lost.

Edge cases: texts shorter than an n-gram are one n-gram; null and empty texts
have no n-grams and no links; repeated rows are copies of each other; an empty
table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.components import connected_components
from equilens.llm.encoding import slices
from equilens.llm.store import stored
from equilens.llm.words import mix, word_hashes
from equilens.session import read_table

SHINGLE = 5
# Two sets are linked when 100 x shared >= 75 x all, that is, when they share at least 3/7 of the sum of their sizes.
CHUNK = 2_000_000
# N-gram counts are kept in so many cells; cells that several n-grams share only make the order less good.
CELLS = 1 << 22
CELL_SLICES = 64
BINS = 128
# In the first passes, the sets of a list are only compared with these (numbered) centres of it.
CENTRES = (range(1, 5), range(5, 21))
# Bits of the filter that says which sets a comparison needs.
FILTER_BITS = 1 << 26
# Pairs that a task gathers before it drops repeats; only what is still too much then is handed on early.
PAIRS_HELD = 1_000_000
POSTING = "key long, id long, size int, place int"


def shingles(texts: pa.Array, words: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts in order, and each text's number of them."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(hashes))  # words from here to the text's end
    total = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for n in range(words):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > n, padded[n : n + len(hashes)], 0)
    first = np.zeros(len(hashes), bool)
    first[(ends - counts)[counts > 0]] = True
    keep = (left >= words) | first
    return mix(total[keep]), np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray], np.ndarray]]:
    """Ids, distinct n-grams and set ids (hashes of the whole set) of runs of documents."""
    for batch in batches:
        for piece in slices(batch, "text", CHUNK):
            grams, counts = shingles(piece["text"])
            ends = np.cumsum(counts)
            found = [np.unique(grams[a:b]) for a, b in zip(ends - counts, ends, strict=True)]
            # Nearly equal sets must not get related ids, so the sum is mixed.
            names = mix(np.array([mix(s).sum(dtype=np.uint64) ^ np.uint64(len(s)) for s in found], np.uint64)).view(np.int64)
            yield piece["doc_id"].to_pylist() if "doc_id" in piece.schema.names else [], found, names


def text_profiles(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Per document: set id, size and bins; and a rarity level for every cell of n-grams."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.uint32)
        names = ["doc_id", "id", "size", "bins", "slice"]
        for doc_ids, found, ids in _sets(batches):
            bins = [np.minimum(np.bincount((s & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes() for s in found]
            for s in found:
                np.add.at(cells, (s >> np.uint64(42)).astype(np.int64), 1)
            columns = [pa.array(doc_ids, pa.int64()), pa.array(ids), pa.array([len(s) for s in found], pa.int32()), pa.array(bins, pa.binary()), pa.nulls(len(ids), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        for n, part in enumerate(np.split(cells, CELL_SLICES)):
            if part.any():
                packed = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.array([zlib.compress(part.tobytes(), 1)]), pa.array([n], pa.int32())]
                yield pa.RecordBatch.from_arrays(packed, names=names)

    def add_cells(table: pa.Table) -> pa.Table:
        total = np.zeros(CELLS // CELL_SLICES, np.uint64)
        for part in table["bins"]:
            total += np.frombuffer(zlib.decompress(part.as_py()), np.uint32)
        levels = np.floor(4 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        return pa.table({"slice": table["slice"][:1], "levels": [levels.tobytes()]})

    rows = stored(docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, id long, size int, bins binary, slice int"), "text-profiles")
    counted = rows.filter("slice IS NOT NULL").select("slice", "bins").groupBy("slice").applyInArrow(add_cells, "slice int, levels binary")
    levels = np.zeros((CELL_SLICES, CELLS // CELL_SLICES), np.uint8)
    for n, found in counted.collect():  # one byte per cell
        levels[n] = np.frombuffer(found, np.uint8)
    return rows.filter("slice IS NULL").drop("slice"), levels.ravel()


def _prefixes(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Lists of the sets that share an n-gram of their prefixes, by n-gram."""
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rare = docs.sparkSession.sparkContext.broadcast(levels)
    fields = ("keys", "owners", "places", "ids", "sizes")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, ids in _sets(batches):
            ids, first = np.unique(ids, return_index=True)
            keys, owners, places, sizes = [], [], [], np.array([len(found[i]) for i in first], np.int32)
            for n, i in enumerate(first):
                grams = found[i]
                level = rare.value[(grams >> np.uint64(42)).astype(np.int64)].astype(np.uint64)
                # The hash starts with the cell, which says nothing new beside the level; its lower bits go first.
                order = np.sort(level << np.uint64(56) | mix(grams) >> np.uint64(8))
                prefix = order[: len(order) - -(-3 * len(order) // 4) + 1] if len(order) else order
                keys.append(prefix)
                owners.append(np.full(len(prefix), n, np.int32))
                places.append(np.arange(len(prefix), dtype=np.int32))
            if not keys:
                continue
            key, owner, place = np.concatenate(keys), np.concatenate(owners), np.concatenate(places)
            part = (key % np.uint64(parts)).astype(np.int32)
            order = np.lexsort((key, part))
            key, owner, place, part = key[order], owner[order], place[order], part[order]
            edges = np.searchsorted(part, np.arange(parts + 1))
            out = []
            for p in np.flatnonzero(np.diff(edges)):
                a, b = edges[p], edges[p + 1]
                mine, local = np.unique(owner[a:b], return_inverse=True)
                # Bytes of equal weight side by side compress better.
                out.append((int(p), key[a:b].view(np.uint8).reshape(-1, 8).T.tobytes(), local.astype("<i4").tobytes(), place[a:b].tobytes(), ids[mine].tobytes(), sizes[mine].tobytes()))
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["part", *fields])

    def gather(table: pa.Table) -> pa.Table:
        columns = [[], [], [], []]
        for keys, owners, places, ids, sizes in zip(*(table[f].to_pylist() for f in fields), strict=True):
            owner = np.frombuffer(owners, "<i4")
            columns[0].append(np.ascontiguousarray(np.frombuffer(keys, np.uint8).reshape(8, -1).T).view("<i8").ravel())
            columns[1].append(np.frombuffer(ids, "<i8")[owner])
            columns[2].append(np.frombuffer(sizes, "<i4")[owner])
            columns[3].append(np.frombuffer(places, "<i4"))
        key, owner, size, place = (np.concatenate(c) for c in columns)
        order = np.lexsort((owner, size, key))
        key, owner, size, place = key[order], owner[order], size[order], place[order]
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])
        key, owner, size, place = key[fresh], owner[fresh], size[fresh], place[fresh]
        same = key[1:] == key[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        return pa.table({"key": key[shared], "id": owner[shared], "size": size[shared], "place": place[shared]})

    dealt = docs.select("text").mapInArrow(deal, "part int, " + ", ".join(f"{f} binary" for f in fields))
    return stored(dealt.groupBy("part").applyInArrow(gather, POSTING), "shared-ngrams")


def _possible(size_a: np.ndarray, place_a: np.ndarray, size_b: np.ndarray, place_b: np.ndarray) -> np.ndarray:
    """Whether sets whose first common n-gram has these places can be similar enough."""
    shared = -(-3 * (size_a.astype(np.int64) + size_b) // 7)
    return np.minimum(size_a - place_a, size_b - place_b) >= shared


def distinct_pairs(found: list[np.ndarray]) -> np.ndarray:
    """Each unordered pair of columns (two rows of ids) once, the smaller id first."""
    pairs = np.sort(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=0)
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    fresh = np.ones(pairs.shape[1], bool)
    fresh[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(0)
    return pairs[:, fresh]


def _candidates(postings: DataFrame, centres: range | None) -> DataFrame:
    """Pairs of sets that meet in a list and pass the length and position filters.

    ``postings`` holds POSTING and ``component``.  With ``centres``, each set is
    compared with a few sets of the list only.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(key, owner, size, place, component) -> Iterator[np.ndarray]:
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            # Lists within one component have nothing to add.
            mixed = np.minimum.reduceat(component, starts) != np.maximum.reduceat(component, starts)
            keep = np.repeat(mixed, np.diff([*starts, len(key)]))
            if not keep.any():
                return
            key, owner, size, place, component = (c[keep] for c in (key, owner, size, place, component))
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            start = np.repeat(starts, np.diff([*starts, len(key)]))
            end = np.repeat([*starts[1:], len(key)], np.diff([*starts, len(key)]))
            at = np.arange(len(key))
            step = 1
            while True:
                if centres:
                    if step > len(centres):
                        break
                    # Smallest by a hash of the set id: mostly the same one in all lists of a group of copies.
                    least = np.lexsort((mix(owner.view(np.uint64) + np.uint64(centres[step - 1])), start))[starts]
                    centre = np.repeat(least, np.diff([*starts, len(key)]))
                    i, j = np.minimum(at, centre), np.maximum(at, centre)
                    step += 1
                else:
                    # Lists ascend by size: once a partner is too long, so are all later ones.
                    at = at[(at + step < end[at])]
                    at = at[3 * size[np.minimum(at + step, len(key) - 1)] <= 4 * size[at].astype(np.int64)]
                    if not len(at):
                        break
                    i, j = at, at + step
                    step += 1
                ok = (component[i] != component[j]) & _possible(size[i], place[i], size[j], place[j])
                yield np.stack([owner[i[ok]], owner[j[ok]]])

        def runs() -> Iterator[np.ndarray]:
            rest: list[np.ndarray] | None = None
            for batch in batches:
                now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                if rest is not None:
                    now = [np.concatenate(x) for x in zip(rest, now, strict=True)]
                if not len(now[0]):
                    continue
                last = int(np.searchsorted(now[0], now[0][-1]))  # the last list may go on
                rest = [c[last:] for c in now]
                if last:
                    yield from lists(*(c[:last] for c in now))
            if rest is not None and len(rest[0]):
                yield from lists(*rest)

        # Similar texts meet in many lists, so repeats are dropped over the whole task.
        found, held = [], 0
        for pairs in runs():
            found.append(pairs)
            held += pairs.shape[1]
            if held > PAIRS_HELD:
                found = [distinct_pairs(found)]
                held = found[0].shape[1]
                if held > PAIRS_HELD // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found[0])), names=["a", "b"])
                    found, held = [], 0
        yield pa.RecordBatch.from_arrays(list(map(pa.array, distinct_pairs(found))), names=["a", "b"])

    ordered = postings.select("key", "id", "size", "place", "component").repartition("key").sortWithinPartitions("key", "size", "id")
    return ordered.mapInArrow(pair, "a long, b long").distinct()


def _bins_allow(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Drop pairs whose n-grams spread too differently over the bins."""
    bins = profiles.filter("size > 0").dropDuplicates(["id"]).select("id", "size", "bins")
    left = bins.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("bins").alias("bins_a"))
    right = bins.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("bins").alias("bins_b"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int32) for c in ("bins_a", "bins_b"))
                total = batch["size_a"].to_numpy().astype(np.int64) + batch["size_b"].to_numpy()
                ok = total - np.abs(x - y).sum(1) >= 2 * -(-3 * total // 7)
                yield batch.select(["a", "b"]).filter(pa.array(ok))

    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "size_a", "size_b", "bins_a", "bins_b").mapInArrow(keep, "a long, b long"), "text-pairs")


def _verify(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that are linked, by comparing their whole sets."""

    def spots(ids: np.ndarray) -> np.ndarray:
        both = ids.view(np.uint64)
        return np.concatenate([both % np.uint64(FILTER_BITS), (both >> np.uint64(32)) % np.uint64(FILTER_BITS)])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            for column in ("a", "b"):
                bits[spots(batch[column].to_numpy())] = True
        packed = np.packbits(bits).reshape(CELL_SLICES, -1)
        some = np.flatnonzero(packed.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([zlib.compress(packed[n].tobytes(), 1) for n in some], pa.binary())], names=["slice", "bits"])

    def unite(table: pa.Table) -> pa.Table:
        total = np.zeros(FILTER_BITS // 8 // CELL_SLICES, np.uint8)
        for part in table["bits"]:
            total |= np.frombuffer(zlib.decompress(part.as_py()), np.uint8)
        return pa.table({"slice": table["slice"][:1], "bits": [total.tobytes()]})

    wanted = np.zeros((CELL_SLICES, FILTER_BITS // 8 // CELL_SLICES), np.uint8)
    # A filter of fixed size; sets that it lets through by mistake are dropped by the join.
    for n, bits in pairs.mapInArrow(mark, "slice int, bits binary").groupBy("slice").applyInArrow(unite, "slice int, bits binary").collect():
        wanted[n] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted.ravel())

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, ids in _sets(batches):
            spot = spots(ids).reshape(2, -1).astype(np.int64)
            ok = ((shared.value[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8)) & 1).all(0)
            chosen = np.flatnonzero(ok)
            yield pa.RecordBatch.from_arrays([pa.array(ids[chosen]), pa.array([found[i].tobytes() for i in chosen], pa.binary())], names=["id", "grams"])

    sets = docs.select("text").mapInArrow(collect_sets, "id long, grams binary").dropDuplicates(["id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch["grams_a"], batch["grams_b"], strict=True):
                x, y = (np.frombuffer(g.as_buffer(), np.uint64) for g in (x, y))
                common = len(x) + len(y) - len(np.union1d(x, y))
                ok.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("grams_b"))
    return stored(pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long"), "text-links")


def link_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text``: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    profiles, levels = text_profiles(docs)
    postings = _prefixes(docs, levels)
    links, roots = None, None
    for centres in (*CENTRES, None):
        placed = postings.withColumn("component", F.col("id"))
        if roots is not None:
            placed = postings.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        more = _verify(docs, _bins_allow(_candidates(placed, centres), profiles))
        links = more if links is None else links.union(more)
        roots = connected_components(links)
    texts = profiles.select("doc_id", "id", F.col("size").cast("long").alias("n_shingles"))
    rooted = texts.filter("n_shingles > 0").join(roots, F.col("id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("root"))
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    empty = texts.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rooted.join(first, "root").select("doc_id", "n_shingles", "component_id").union(empty)


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``."""
    return link_texts(read_table(spark, root, "documents"))
