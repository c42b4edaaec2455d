"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  They encode the library's NULL rules: division by zero gives
NULL (never an error or infinity), NaN never appears, and clipping keeps NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

NY_TZ = "America/New_York"
TRADING_DAYS = 252


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col(num), F.nullif(col(den), F.lit(0.0)))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi]; NULL stays NULL."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def ny_date(ts: str | Column) -> Column:
    """Calendar date of a UTC instant in New York time."""
    return F.to_date(F.from_utc_timestamp(col(ts), NY_TZ))


def series_window(key: str | list[str] = "symbol", order: str | list[str] = "trade_date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else key
    orders = [order] if isinstance(order, str) else order
    return Window.partitionBy(*keys).orderBy(*orders)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n - 1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, 0)


def full_mean(c: str | Column, w: WindowSpec, n: int) -> Column:
    """Mean of the last n values, NULL until the frame holds n non-NULL values."""
    c = col(c)
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def full_std(c: str | Column, w: WindowSpec, n: int) -> Column:
    """Sample deviation of the last n values, NULL until n non-NULL values."""
    c = col(c)
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == n, F.stddev_samp(c).over(frame))


def full_min(c: str | Column, w: WindowSpec, n: int) -> Column:
    c = col(c)
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == n, F.min(c).over(frame))


def full_max(c: str | Column, w: WindowSpec, n: int) -> Column:
    c = col(c)
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == n, F.max(c).over(frame))


def stable(c: str | Column, digits: int = 9) -> Column:
    """A value rounded for comparison with another: averages that are equal in
    exact arithmetic can differ in their last bits depending on summation
    order, so crossings and band touches compare values at 9 decimals."""
    return F.round(col(c), digits)


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals (Spark's ``round``)."""
    return F.round(col(c), digits)


def annualised_pct(std: str | Column) -> Column:
    """A daily deviation as an annual percentage."""
    return col(std) * F.lit(TRADING_DAYS ** 0.5) * F.lit(100.0)


# White space that text cleaning strips from both ends: ASCII white space plus
# the Unicode spaces (no-break, en/em, thin, ideographic, line separators).
WHITESPACE_CLASS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def trimmed_upper(c: str | Column) -> Column:
    return F.upper(strip_text(c))
