"""A word n-gram model with interpolated, modified Kneser-Ney smoothing.

Counting runs in Spark.  The vocabulary is stored as sorted arrays of word
hashes; a word's place in them is its number, and pairs of such numbers, sorted
again, hold the counts of word pairs.  Workers map these files into memory, so
the processes of a machine share one copy and read only the pages they need.

Pairs are dealt to tasks by ranges of equal weight, which follow from the word
counts alone; a very frequent word's pairs are spread over many ranges.

Edge cases: a null or empty text is its end token alone; unknown words get the
share of an unseen word; repeated rows count each; a table without training rows
gives the uniform model; an empty table gives no rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.encoding import slices
from equilens.llm.store import open_folder, publish, shared_folder, stored
from equilens.llm.words import mix, word_hashes
from equilens.session import read_table

# The end of a text is a word of its own.
END = np.uint64(mix(np.array([0x656E64], np.uint64))[0])
# Distinct entries a task gathers before it hands them on.
GATHERED = 4_000_000
CHUNK = 2_000_000
PACKED = "part int, keys binary, counts binary"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with the end of each text, and each text's number of tokens."""
    words, counts = word_hashes(texts)
    return np.insert(words, np.cumsum(counts), END), counts + 1


class _Counter:
    """Counts 64-bit keys in bounded memory; ``tags`` are fixed by the key."""

    def __init__(self):
        self.rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None, tags: np.ndarray | None = None) -> None:
        if counts is None:
            keys, counts = np.unique(keys, return_counts=True)
        self.rows.append((keys, counts.astype(np.int64), np.zeros(len(keys), np.int32) if tags is None else tags.astype(np.int32)))
        self.size += len(keys)

    def take(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ascending distinct keys, their total counts and their tags."""
        if not self.size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        keys, counts, tags = (np.concatenate(x) for x in zip(*self.rows, strict=True))
        self.rows, self.size = [], 0
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], np.add.reduceat(counts[order], first), tags[order][first]


def _pack(parts: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each part; the parts must ascend."""
    found, first = np.unique(parts, return_index=True)
    edges = [*first, len(parts)]
    spans = list(zip(edges[:-1], edges[1:], strict=True))
    packed = [pa.array([v[a:b].tobytes() for a, b in spans], pa.binary()) for v in (keys, counts.astype("<i8"))]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *packed], names=["part", "keys", "counts"])


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    counter = _Counter()
    for keys, counts in zip(table["keys"].to_pylist(), table["counts"].to_pylist(), strict=True):
        counter.add(np.frombuffer(keys, "<u8"), np.frombuffer(counts, "<i8"))
    return table["part"][0].as_py(), *counter.take()[:2]


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and 3 or more, from the numbers of entries seen 1 to 4 times."""
    n1, n2, n3, n4 = (float(x) for x in n)
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1.0, 2.0, 3.0])])


def _seen(counts: np.ndarray) -> np.ndarray:
    """How many entries were seen once, twice, three and four times."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


@dataclass
class PairModel:
    """Names and totals of the model's files; their content stays in the folder."""

    folder: str
    word_files: list[str]
    word_starts: np.ndarray  # number of the first word of each file, and of all words
    tokens: int
    texts: int
    bits: int  # word files split the hashes by so many leading bits
    pair_parts: int
    pair_files: dict[int, str]
    link_files: dict[int, str]
    pair_discounts: np.ndarray
    link_discounts: np.ndarray
    links_seen: np.ndarray  # words with 1, 2, 3 or more distinct predecessors
    links: int

    @property
    def words(self) -> int:
        return int(self.word_starts[-1])


class _Files:
    """The model's arrays, mapped into this process."""

    def __init__(self, folder: str):
        self.store, self.path = open_folder(folder)
        self.maps: dict[str, np.ndarray] = {}

    def array(self, name: str) -> np.ndarray:
        if name not in self.maps:
            if self.store.type_name == "local":
                buffer = pa.memory_map(f"{self.path}/{name}").read_buffer()
            else:
                buffer = self.store.open_input_file(f"{self.path}/{name}").read_buffer()
            self.maps[name] = np.frombuffer(buffer, "<u8")
        return self.maps[name]


def _files(folder: str) -> _Files:
    """Kept between the tasks of a worker process (see ``encoding.encoder``)."""
    kept = sys.modules.setdefault("_equilens_worker", ModuleType("_equilens_worker"))
    if getattr(kept, "model", None) is None or kept.model_folder != folder:
        kept.model, kept.model_folder = _Files(folder), folder
    return kept.model


def _look_up(model: PairModel, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For ascending distinct hashes: known, number, count and tokens before the word."""
    files = _files(model.folder)
    known, number = np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    count, before = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
    edges = np.searchsorted(hashes >> np.uint64(64 - model.bits), np.arange(len(model.word_files) + 1))
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        n = int(model.word_starts[part + 1] - model.word_starts[part])
        if a == b or not n:
            continue
        held = files.array(model.word_files[part])
        at = np.minimum(np.searchsorted(held[:n], hashes[a:b]), n - 1)
        known[a:b] = held[at] == hashes[a:b]
        number[a:b] = model.word_starts[part] + at
        before[a:b] = held[n + at]
        count[a:b] = held[n + at + 1] - held[n + at]
    return known, number, np.where(known, count, 0), before


def _pairs(starts: np.ndarray, numbers: np.ndarray, first: int) -> np.ndarray:
    """Keys of all (previous word, word); the word before a text is ``first``."""
    previous = np.concatenate([[first], numbers[:-1]])
    previous[starts] = first
    return (previous.astype(np.uint64) << np.uint64(32)) | numbers.astype(np.uint64)


def _pair_part(model: PairModel, before: np.ndarray, count: np.ndarray, before_next: np.ndarray) -> np.ndarray:
    """The range that a pair belongs to; ascends with the pair's key."""
    total = model.tokens + model.texts
    place = (before + count * (before_next / max(model.tokens, 1))) / max(total, 1)
    return np.minimum((place * model.pair_parts).astype(np.int64), model.pair_parts - 1)


def _weighed_pairs(model: PairModel, tokens: np.ndarray, lengths: np.ndarray):
    """Distinct pairs of a chunk: keys, parts, and for each token its pair and word."""
    hashes, word = np.unique(tokens, return_inverse=True)
    known, number, count, before = _look_up(model, hashes)
    starts = np.cumsum(lengths) - lengths
    # Words are numbered in hash order, so unknown ones take no number of their own.
    keys, pair = np.unique(_pairs(starts, np.where(known, number, model.words + 1)[word], model.words), return_inverse=True)
    one = np.zeros(len(keys), np.int64)
    one[pair] = np.arange(len(tokens))
    previous = np.where(np.isin(one, starts), -1, word[one - 1])
    opening = previous < 0
    part = _pair_part(
        model, np.where(opening, model.tokens, before[previous]), np.where(opening, model.texts, count[previous]), before[word[one]]
    )
    return hashes, word, known, number, count, keys, pair, part, previous, one


def fit_pairs(texts: DataFrame, label: str = "language-model") -> PairModel:
    """Count the words and word pairs of column ``text``."""
    spark = texts.sparkSession
    folder = shared_folder(spark, label)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bits = max(1, (parts - 1).bit_length())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter()
        for batch in batches:
            for piece in slices(batch, "text", CHUNK):
                counter.add(_tokens(piece["text"])[0])
                if counter.size > GATHERED:
                    yield pack_words(*counter.take())
        yield pack_words(*counter.take())

    def pack_words(keys: np.ndarray, counts: np.ndarray, _tags: np.ndarray) -> pa.RecordBatch:
        return _pack((keys >> np.uint64(64 - bits)).astype(np.int64), keys, counts)

    def write_words(table: pa.Table) -> pa.Table:
        part, keys, counts = _merged(table)
        columns = {"keys": [keys.tobytes()], "counts": [counts.tobytes()], "n": [len(keys)], "total": [int(counts.sum())]}
        return pa.table({"part": pa.array([part], pa.int32()), **columns})

    text = texts.select("text")
    merged = text.mapInArrow(count_words, PACKED).groupBy("part").applyInArrow(write_words, PACKED + ", n long, total long")
    merged = stored(merged, "word-counts")
    # One short row per part.
    sizes = {r["part"]: (r["n"], r["total"]) for r in merged.select("part", "n", "total").collect()}
    per_part = np.array([sizes.get(p, (0, 0)) for p in range(1 << bits)], np.int64)
    word_starts = np.concatenate([[0], np.cumsum(per_part[:, 0])])
    token_starts = np.concatenate([[0], np.cumsum(per_part[:, 1])])
    if word_starts[-1] + 2 >= 1 << 32:
        raise OverflowError("word numbers take 32 bits")

    def place_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys, counts, *_ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                running = token_starts[part] + np.concatenate([[0], np.cumsum(np.frombuffer(counts, "<u8"))]).astype("<u8")
                name = publish(folder, "words", lambda out, k=keys, r=running: (out.write(k), out.write(r.astype("<u8").tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([name])], names=["part", "file"])

    named = dict(map(tuple, merged.mapInArrow(place_words, "part int, file string").collect()))
    nothing = np.zeros(4, np.int64)
    tokens = int(token_starts[-1])
    model = PairModel(folder, [named.get(p, "") for p in range(1 << bits)], word_starts, tokens, 0, bits, parts, {}, {}, _discounts(nothing), _discounts(nothing), nothing, 0)
    if not tokens:
        return model
    model.texts = text.count()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter()

        def packed() -> pa.RecordBatch:
            keys, counts, part = counter.take()
            return _pack(part, keys, counts)

        for batch in batches:
            for piece in slices(batch, "text", CHUNK):
                *_, keys, pair, part, _, _ = _weighed_pairs(model, *_tokens(piece["text"]))
                counter.add(keys, np.bincount(pair, minlength=len(keys)), part)
                if counter.size > GATHERED:
                    yield packed()
        if counter.size:
            yield packed()

    def write_pairs(table: pa.Table) -> pa.Table:
        part, keys, counts = _merged(table)
        name = publish(folder, "pairs", lambda out: (out.write(keys.tobytes()), out.write(counts.astype("<u8").tobytes())))
        return pa.table({"part": pa.array([part], pa.int32()), "file": [name], "seen": [_seen(counts).tolist()]})

    pairs = text.mapInArrow(count_pairs, PACKED).groupBy("part").applyInArrow(write_pairs, "part int, file string, seen array<long>")
    pairs = stored(pairs, "pair-files")
    rows = pairs.collect()
    model.pair_files = {r["part"]: r["file"] for r in rows}
    model.pair_discounts = _discounts(np.sum([r["seen"] for r in rows], axis=0))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each word: successors seen once, twice or more often, and distinct predecessors."""
        for batch in batches:
            for name in batch["file"].to_pylist():
                held = _files(folder).array(name)
                keys, counts = held[: len(held) // 2], held[len(held) // 2 :]
                level = np.minimum(counts, 3).astype(np.uint64) - np.uint64(1)
                found = _Counter()
                found.add((keys >> np.uint64(32)) << np.uint64(2) | level)
                found.add((keys & np.uint64(0xFFFFFFFF)) << np.uint64(2) | np.uint64(3))
                keys, counts, _ = found.take()
                yield _pack(np.searchsorted(word_starts[1:-1], (keys >> np.uint64(2)).astype(np.int64), "right"), keys, counts)

    def write_links(table: pa.Table) -> pa.Table:
        part, keys, counts = _merged(table)
        start, size = int(word_starts[part]), int(word_starts[part + 1] - word_starts[part]) + 1
        links = np.zeros((size, 4), "<u8")
        links[(keys >> np.uint64(2)).astype(np.int64) - start, (keys & np.uint64(3)).astype(np.int64)] = counts
        name = publish(folder, "links", lambda out: out.write(links.tobytes()))
        before = links[:, 3].astype(np.int64)
        seen = [*_seen(before).tolist(), int((before > 2).sum()), int(before.sum())]
        return pa.table({"part": pa.array([part], pa.int32()), "file": [name], "seen": [seen]})

    spread = pairs.select("file").repartition(parts, "file")
    links = spread.mapInArrow(count_links, PACKED).groupBy("part").applyInArrow(write_links, "part int, file string, seen array<long>").collect()
    model.link_files = {r["part"]: r["file"] for r in links}
    seen = np.sum([r["seen"] for r in links], axis=0)
    model.link_discounts = _discounts(seen[:4])
    model.links_seen, model.links = np.array([seen[0], seen[1], seen[4]]), int(seen[5])
    return model


def _links_of(model: PairModel, numbers: np.ndarray) -> np.ndarray:
    """Successor and predecessor statistics of ascending word numbers."""
    out = np.zeros((len(numbers), 4), np.int64)
    part = np.searchsorted(model.word_starts[1:-1], numbers, "right")
    for p in np.unique(part):
        if p in model.link_files:
            at = part == p
            out[at] = _files(model.folder).array(model.link_files[p]).reshape(-1, 4)[numbers[at] - model.word_starts[p]]
    return out


def _log_scores(model: PairModel, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of every token under the model, and its training count."""
    if not model.tokens:
        return np.full(len(tokens), -np.log10(model.words + 1)), np.zeros(len(tokens), np.int64)
    hashes, word, known, number, count, keys, pair, part, previous, one = _weighed_pairs(model, tokens, lengths)
    stats = np.zeros((len(hashes), 4), np.int64)
    stats[known] = _links_of(model, number[known])
    # A word on its own: by the number of distinct words before it.
    before = stats[:, 3]
    spare = (model.links_seen @ model.link_discounts[1:]) / model.links
    alone = np.maximum(before - model.link_discounts[np.minimum(before, 3)], 0) / model.links + spare / (model.words + 1)
    # A word after another one.
    found = np.zeros(len(keys), np.int64)
    for p in np.unique(part):
        if p in model.pair_files:
            at = np.flatnonzero(part == p)
            held = _files(model.folder).array(model.pair_files[p])
            n = len(held) // 2
            place = np.minimum(np.searchsorted(held[:n], keys[at]), n - 1)
            found[at] = np.where(held[place] == keys[at], held[n + place], 0)
    opening = previous < 0
    start = _links_of(model, np.array([model.words]))[0]
    follow = np.where(opening[:, None], start[:3], stats[previous, :3])
    total = np.where(opening, model.texts, count[previous])
    weight = np.where(total > 0, follow @ model.pair_discounts[1:] / np.maximum(total, 1), 1.0)
    share = np.maximum(found - model.pair_discounts[np.minimum(found, 3)], 0) / np.maximum(total, 1)
    return np.log10(share + weight * alone[word[one]])[pair], count[word]


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """Per document: n_tokens, n_known, base_score (smoothed word counts) and score."""
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", CHUNK):
                tokens, lengths = _tokens(piece["text"])
                logs, counts = _log_scores(model, tokens, lengths)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((counts + 1) / (model.tokens + model.words + 1))
                sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, logs)]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(lengths), *map(pa.array, sums)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def kept_back(doc_id: Column) -> Column:
    """A fixed seventh of the documents, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents`` with a model learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    model = fit_pairs(docs.filter(~kept_back(F.col("doc_id"))))
    scored = score_texts(docs, model)
    return scored.select("doc_id", kept_back(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
