"""Words of many texts at once, as 64-bit hashes.

The bytes of a whole batch are hashed together with array operations: the hash
of a word is a difference of running sums, so no text is cut into strings.
ASCII letters count as lower case; words are runs of anything but ASCII white
space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(_FACTOR))


_LETTER = _letters()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and each text's number of words."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    space = _SPACE[data]
    cut = np.concatenate([[True], space])  # a word may begin after white space, and where a text begins
    cut[bounds] = True
    starts = np.flatnonzero(cut[:-1] & ~space)
    last = np.ones(size, bool)
    last[:-1] = space[1:]
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(last & ~space) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_LETTER[data] * _powers(_FACTOR, size), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])
    return hashes, np.diff(np.searchsorted(starts, bounds)).astype(np.int64)


def reference_hash(word: str) -> int:
    """The hash of one word, computed letter by letter."""
    total, power = 0, 1
    for byte in word.encode():
        total = (total + int(_LETTER[byte]) * power) % (1 << 64)
        power = power * _FACTOR % (1 << 64)
    return int(mix(np.array([total], np.uint64))[0])
