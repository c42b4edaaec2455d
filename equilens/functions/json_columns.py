"""Lists, maps and parameter records to and from JSON text columns.

Stores that keep a watch list, an indicator snapshot or a run's parameters in
one text column use these; all are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def symbols_to_json(symbols: Column) -> Column:
    """An array of symbols as a JSON list."""
    return F.to_json(symbols)


def symbols_from_json(text: Column) -> Column:
    """A JSON list of symbols back to an array (NULL for malformed text)."""
    return F.from_json(text, T.ArrayType(T.StringType()))


def indicators_to_json(names: list[str]) -> Column:
    """Named numeric columns as one JSON object text."""
    return F.to_json(F.create_map(*[x for n in names for x in (F.lit(n), F.col(n).cast("double"))]))


def indicators_from_json(text: Column) -> Column:
    return F.from_json(text, T.MapType(T.StringType(), T.DoubleType()))


def record_to_json(*cols: str) -> Column:
    """Several columns (a run's parameters, say) as one JSON object text."""
    return F.to_json(F.struct(*cols))
