"""Blocks of vectors: many rows of a vector table packed into one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors that the driver looks at to divide the space; any number gives right results.
PIVOTS = 16


def usable(vector: Column) -> Column:
    """Neither null or empty nor with a null, infinite or not-a-number component."""
    limit = float(np.finfo(np.float64).max)
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= limit, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def pick_pivots(df: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """A few distinct vectors, chosen by a hash of their values."""
    rows = df.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(count).collect()
    return np.array([r["vector"] for r in rows], np.float64)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two matrices."""
    squares = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(squares, 0))


def blocks(ids: np.ndarray, points: np.ndarray, size: int) -> Iterator[tuple[bytes, bytes]]:
    for at in range(0, len(ids), size):
        yield ids[at : at + size].astype("<i8").tobytes(), points[at : at + size].tobytes()


def unpack(ids: bytes, points: bytes, kind=np.float64) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(points, kind).reshape(len(found), -1)
