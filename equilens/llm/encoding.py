"""Token ids of whole texts, with the ids of repeated words remembered.

A byte-pair tokenizer cuts a text at its spaces before it merges anything, so
a word between two single spaces always gets the same ids.  Encoding each
distinct word once and looking up the rest is several times faster than
encoding every text, and gives the same ids.
"""

from __future__ import annotations

import os
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count, islice
from types import ModuleType

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Words remembered by one Python worker before it forgets those met once (about 80 MB).
WORDS_KEPT = 1 << 19
# New words that are encoded as one input.
WORDS_AN_INPUT = 64


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; it travels with the job, so workers need no file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts with a ``tokenizers`` definition through a word memory."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Looking up a new word gives it the next number.
        self.index: defaultdict[str, int] = defaultdict(count().__next__)
        self.length = np.zeros(1 << 16, np.int64)
        self.start = np.zeros(1 << 16, np.int64)
        self.met = np.zeros(1 << 16, np.int64)
        self.pool = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _forget(self) -> None:
        """Keep the words met more than once, unless they are too many themselves."""
        kept = self.met[: len(self.index)] > 1
        if kept.sum() > WORDS_KEPT // 2:
            kept[:] = False
        words = list(compress(self.index, kept))
        self.index = defaultdict(count(len(words)).__next__, zip(words, range(len(words)), strict=True))
        length, start = self.length[: len(kept)][kept], self.start[: len(kept)][kept]
        sizes = np.maximum(length, 0)
        begins = np.cumsum(sizes) - sizes
        self.used = int(sizes.sum())
        self.pool[: self.used] = self.pool[np.repeat(start - begins, sizes) + np.arange(self.used)]
        self.length[: len(words)], self.start[: len(words)] = length, begins
        self.met[:] = 0

    def _learn(self, first: int) -> None:
        """Encode the words that were numbered from ``first`` on.

        Many words share one input, which takes half the time of an input for
        each; a token belongs to the word in whose part of the input it begins.
        """
        words = list(islice(reversed(self.index), len(self.index) - first))[::-1]
        # Spaces that touch other white space are cut differently in context:
        # length -1 marks such a word, and its text is then encoded as a whole.
        plain = np.array([w != "" and not w[-1].isspace() and not w[0].isspace() for w in words])
        whole = [w for w, p in zip(words, plain, strict=True) if p]
        inputs = [" " + " ".join(whole[i : i + WORDS_AN_INPUT]) for i in range(0, len(whole), WORDS_AN_INPUT)]
        found = self.tokenizer.encode_batch(inputs, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        begins = np.fromiter((start for e in found for start, _ in e.offsets), np.int64, len(ids))
        before = np.cumsum([0, *map(len, inputs)])[:-1]
        begins += np.repeat(before, [len(e.ids) for e in found])
        parts = np.cumsum([0, *(len(w) + 1 for w in whole)])[:-1]
        lengths = np.full(len(words), -1)
        lengths[plain] = np.bincount(np.searchsorted(parts, begins, "right") - 1, minlength=len(whole))
        while first + len(words) > len(self.length):
            self.length, self.start, self.met = (np.concatenate([a, np.zeros_like(a)]) for a in (self.length, self.start, self.met))
        while self.used + len(ids) > len(self.pool):
            self.pool = np.resize(self.pool, 2 * len(self.pool))
        new, sizes = slice(first, first + len(words)), np.maximum(lengths, 0)
        self.start[new] = self.used + np.cumsum(sizes) - sizes
        self.length[new] = lengths
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and how many each text has."""
        if len(self.index) > WORDS_KEPT:
            self._forget()
        counts = np.zeros(len(texts), np.int64)
        words: list[str] = []
        heads: list[int] = []  # texts' first words, which have no space before them
        for i, text in enumerate(texts):
            if text:
                parts = text.split(" ")
                heads.append(i)
                counts[i] = len(parts) - 1
                words += parts[1:]
        known = len(self.index)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if len(self.index) > known:
            self._learn(known)
        self.met += np.bincount(at, minlength=len(self.met))
        lengths = self.length[at]
        ends = np.cumsum(counts)
        odd = np.concatenate([[0], np.cumsum(lengths < 0)])
        whole = odd[ends] > odd[ends - counts]
        first = dict(zip(heads, self.tokenizer.encode_batch_fast([texts[i] if whole[i] or texts[i][0].isspace() else texts[i].split(" ", 1)[0] for i in heads], add_special_tokens=False), strict=True))
        sizes = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))])
        body = self.pool[np.repeat(self.start[at] - sizes[:-1], np.maximum(lengths, 0)) + np.arange(sizes[-1])]
        pieces, totals = [], np.zeros(len(texts), np.int64)
        for i in heads:
            head = np.asarray(first[i].ids, np.uint32)
            pieces.append(head)
            totals[i] = len(head)
            if not whole[i] and not texts[i][0].isspace():
                tail = body[sizes[ends[i] - counts[i]] : sizes[ends[i]]]
                pieces.append(tail)
                totals[i] += len(tail)
        return (np.concatenate(pieces) if pieces else np.zeros(0, np.uint32)), totals


def encoder(definition: str) -> WordEncoder:
    """The worker process's encoder for a tokenizer, kept between tasks.

    This package's functions travel to the workers by value, so their globals
    last for one task only; a module of that process holds the encoder.  Spark
    fills the cores with tasks, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kept = sys.modules.setdefault("_equilens_worker", ModuleType("_equilens_worker"))
    if getattr(kept, "definition", None) != definition:
        kept.encoder, kept.definition = WordEncoder(definition), definition
    return kept.encoder


def slices(batch: pa.RecordBatch, column: str, chars: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``chars`` bytes of text (one row at least)."""
    import pyarrow.compute as pc

    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + chars, "right")))
        yield batch.slice(start, stop - start)
        start = stop
