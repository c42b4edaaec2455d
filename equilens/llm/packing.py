"""Pack token sequences into windows of a fixed length with bounded memory.

Each task keeps a fixed number of open windows.  A document goes to the window
that it fills best.  When none has room, the fullest one is completed with the
document's first tokens and emitted.  What stays open at the end of a task is
merged into at most one unfinished window, and the unfinished windows of many
tasks are packed once more.

Edge cases: a null or empty text still has its end token; documents longer than
a window are cut; repeated rows are packed each; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.encoding import encoder, read_tokenizer, slices
from equilens.llm.store import stored
from equilens.session import read_table

WINDOW = 1024
OPEN_WINDOWS = 64
PIECES = "sequence_id long, offset long, doc_id long, start long, doc_tokens long, unfinished boolean, tokens array<int>"
# Sequence ids of a task start at its partition number times this.
TASK_IDS = 1 << 33
# The unfinished windows of so many tasks are packed together, which bounds that
# work at any size and leaves one padded window for all of these tasks.
MERGED_TASKS = 1024


class Piece:
    """A run of one document's tokens."""

    __slots__ = ("doc_id", "start", "doc_tokens", "tokens")

    def __init__(self, doc_id, start: int, doc_tokens: int, tokens: np.ndarray):
        self.doc_id, self.start, self.doc_tokens, self.tokens = doc_id, start, doc_tokens, tokens

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.tokens[:at])
        return head, Piece(self.doc_id, self.start + at, self.doc_tokens, self.tokens[at:])


class Packer:
    """Best-fit packing with at most ``windows`` open windows of ``length`` tokens."""

    def __init__(self, length: int = WINDOW, windows: int = OPEN_WINDOWS):
        self.length, self.windows = length, windows
        self.open: list[tuple[int, list[Piece]]] = []  # free room, pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the windows that this completes."""
        while (size := len(piece.tokens)) >= self.length:
            head, piece = piece.cut(self.length)
            yield [head]
        if not size:
            return
        fitting = [i for i, (room, _) in enumerate(self.open) if room >= size]
        if fitting:
            best = min(fitting, key=lambda i: self.open[i][0])
            room, pieces = self.open.pop(best)
            pieces.append(piece)
            if room > size:
                self.open.append((room - size, pieces))
            else:
                yield pieces
            return
        if len(self.open) == self.windows:
            room, pieces = self.open.pop(min(range(self.windows), key=lambda i: self.open[i][0]))
            head, piece = piece.cut(room)
            yield [*pieces, head]
        self.open.append((self.length - len(piece.tokens), [piece]))

    def finish(self) -> Iterator[list[Piece]]:
        """Merge the open windows; the last one yielded may be unfinished."""
        rest = [p for _, pieces in sorted(self.open, key=lambda w: w[0]) for p in pieces]
        window: list[Piece] = []
        room = self.length
        for piece in rest:
            while len(piece.tokens) >= room:
                head, piece = piece.cut(room)
                yield [*window, head]
                window, room = [], self.length
            if len(piece.tokens):
                window.append(piece)
                room -= len(piece.tokens)
        self.open = []
        if window:
            yield window


class _Rows:
    """Collects packed windows and hands them out as record batches."""

    def __init__(self, first_id: int, length: int):
        self.next_id, self.length = first_id, length
        self.rows: list[tuple] = []
        self.tokens: list[np.ndarray] = []
        self.size = 0

    def put(self, window: list[Piece]) -> None:
        offset, total = 0, sum(len(p.tokens) for p in window)
        for p in window:
            self.rows.append((self.next_id, offset, p.doc_id, p.start, p.doc_tokens, total < self.length))
            self.tokens.append(p.tokens)
            offset += len(p.tokens)
        self.size += total
        self.next_id += 1

    def batch(self) -> pa.RecordBatch:
        names = ["sequence_id", "offset", "doc_id", "start", "doc_tokens", "unfinished"]
        columns = list(zip(*self.rows, strict=True)) or [()] * len(names)
        arrays = [pa.array(c, pa.bool_() if n == "unfinished" else pa.int64()) for n, c in zip(names, columns, strict=True)]
        ends = np.cumsum([0, *map(len, self.tokens)]).astype(np.int32)
        values = np.concatenate(self.tokens).astype(np.int32) if self.tokens else np.zeros(0, np.int32)
        arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
        self.rows, self.tokens, self.size = [], [], 0
        return pa.RecordBatch.from_arrays(arrays, names=[*names, "tokens"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = WINDOW, windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack ``doc_id``, ``text`` into sequences; one row per piece with its tokens.

    ``tokenizer`` is a definition as returned by ``read_tokenizer``; ``end_id``
    closes every document.  All sequences are full, except one for every
    ``MERGED_TASKS`` tasks.
    """

    def pack(pieces: Iterator[Piece], first_id: int) -> Iterator[pa.RecordBatch]:
        packer, rows = Packer(length, windows), _Rows(first_id, length)
        for piece in pieces:
            for window in packer.add(piece):
                rows.put(window)
            if rows.size > 1_000_000:
                yield rows.batch()
        for window in packer.finish():
            rows.put(window)
        yield rows.batch()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = encoder(tokenizer).encode(part["text"].to_pylist())
                at = 0
                for doc_id, n in zip(part["doc_id"].to_pylist(), counts.tolist(), strict=True):
                    yield Piece(doc_id, 0, n + 1, np.append(ids[at : at + n], np.uint32(end_id)))
                    at += n

    def unfinished(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for row in batch.to_pylist():
                yield Piece(row["doc_id"], row["start"], row["doc_tokens"], np.asarray(row["tokens"], np.uint32))

    first = docs.select("doc_id", "text").mapInArrow(lambda it: pack(encoded(it), TaskContext.get().partitionId() * TASK_IDS), PIECES)
    first = stored(first, "packed")
    team = F.floor(F.col("sequence_id") / (TASK_IDS * MERGED_TASKS))
    rest = first.filter("unfinished").repartition(team).sortWithinPartitions("sequence_id", "offset")
    merged = rest.mapInArrow(lambda it: pack(unfinished(it), (TASK_IDS << 29) + TaskContext.get().partitionId() * TASK_IDS), PIECES)
    return first.filter("NOT unfinished").unionByName(merged).drop("unfinished")


def token_checksums(df: DataFrame) -> DataFrame:
    """Replace ``tokens`` by their number and CRC-32 (as little-endian 32-bit integers)."""
    import zlib

    others = [f for f in df.schema.fields if f.name != "tokens"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", length long, ids_crc32 long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ends = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            columns = [batch[f.name] for f in others] + [pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in others), "length", "ids_crc32"])

    return df.mapInArrow(digest, schema)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all ``documents`` and return every piece with a checksum of its tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = read_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = token_checksums(pack_documents(read_table(spark, root, "documents"), tokenizer))
    return pieces.select("doc_id", "start", "length", F.col("ids_crc32"), "doc_tokens", "sequence_id", "offset")
