"""Technical indicators over the long bar table (every symbol at once).

Rolling statistics are native window aggregates on one window spec
(``partitionBy(symbol).orderBy(trade_date)``), so they cost one exchange and
stay in generated code.  Exponential averages are recurrences no window
aggregate expresses; they run in one grouped Arrow kernel per symbol placed
after the windows, which reuses the same hash partitioning (no second
exchange).  A symbol's daily series is bounded by the calendar, so a group is
small whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equilens.functions.columns import (
    clip,
    full_max,
    full_mean,
    full_min,
    full_std,
    running,
    safe_div,
    series_window,
)

# An exponential-average step: (output, input, span, adjusted).  A step whose
# input is "a-b" is the difference of two earlier outputs or inputs.
EmaStep = tuple[str, str, int, bool]

MACD_STEPS: list[EmaStep] = [
    ("ema12", "close", 12, False),
    ("ema26", "close", 26, False),
    ("macd", "ema12-ema26", 0, False),
    ("macd_signal", "macd", 9, False),
    ("macd_hist", "macd-macd_signal", 0, False),
]


def _ema(values: np.ndarray, span: int, adjusted: bool) -> np.ndarray:
    """Recursive EMA from the first value (adjusted=False) or the
    normalised weighted mean over all history (adjusted=True)."""
    alpha = 2.0 / (span + 1.0)
    s = pd.Series(values, dtype="float64")
    return s.ewm(alpha=alpha, adjust=adjusted, ignore_na=True).mean().to_numpy()


def ema_columns(
    df: DataFrame,
    steps: Sequence[EmaStep] = MACD_STEPS,
    key: str = "symbol",
    order: str = "trade_date",
    keep_lag: Sequence[str] = (),
) -> DataFrame:
    """Append exponential averages per ``key`` in ``order``.

    ``keep_lag`` names outputs whose previous-row value is also emitted as
    ``<name>_prev`` so that cross detection needs no further window.
    """
    out_fields = list(df.schema.fields)
    for name, _, _, _ in steps:
        out_fields.append(T.StructField(name, T.DoubleType()))
    for name in keep_lag:
        out_fields.append(T.StructField(f"{name}_prev", T.DoubleType()))
    schema = T.StructType(out_fields)
    names = [f.name for f in schema.fields]
    steps = list(steps)
    keep_lag = list(keep_lag)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        for name, src, span, adjusted in steps:
            if "-" in src:
                a, b = src.split("-")
                pdf[name] = pdf[a].astype("float64") - pdf[b].astype("float64")
            else:
                pdf[name] = _ema(pdf[src].to_numpy(dtype="float64", na_value=np.nan), span, adjusted)
        for name in keep_lag:
            pdf[f"{name}_prev"] = pdf[name].shift(1)
        return pdf[names]

    return df.groupBy(key).applyInPandas(kernel, schema)


def with_returns(bars: DataFrame, key: str = "symbol", order: str = "trade_date") -> DataFrame:
    w = series_window(key, order)
    prev = F.lag("close").over(w)
    return bars.withColumn("prev_close", prev).withColumns(
        {
            "ret": safe_div(F.col("close"), F.col("prev_close")) - 1,
            "log_ret": F.log(safe_div(F.col("close"), F.col("prev_close"))),
        }
    )


def rsi_expr(gain_mean: Column, loss_mean: Column, epsilon: float = 0.0) -> Column:
    """100 - 100 / (1 + gain / loss) from simple rolling means.

    With ``epsilon`` 0: zero loss and positive gain gives 100, both zero NULL.
    With a positive ``epsilon`` added to the loss, flat gives 0.
    """
    if epsilon:
        return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain_mean / (loss_mean + F.lit(epsilon)))
    return (
        F.when(gain_mean.isNull() | loss_mean.isNull(), F.lit(None))
        .when((loss_mean == 0) & (gain_mean > 0), F.lit(100.0))
        .when((loss_mean == 0) & (gain_mean == 0), F.lit(None))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain_mean / loss_mean))
    )


def window_indicators(bars: DataFrame, key: str = "symbol", order: str = "trade_date", extra_sma: Sequence[int] = ()) -> DataFrame:
    """All rolling-window indicators (everything except the EMA family)."""
    w = series_window(key, order)
    df = with_returns(bars, key, order)
    d = F.coalesce(F.col("close") - F.col("prev_close"), F.lit(0.0))
    df = df.withColumns(
        {
            "_gain": F.greatest(d, F.lit(0.0)),
            "_loss": F.greatest(-d, F.lit(0.0)),
            "_tr": F.greatest(
                F.col("high") - F.col("low"),
                F.abs(F.col("high") - F.col("prev_close")),
                F.abs(F.col("low") - F.col("prev_close")),
            ),
            "_tp_v": F.col("volume") * (F.col("high") + F.col("low") + F.col("close")) / 3.0,
            "_obv_step": F.coalesce(F.signum(F.col("close") - F.col("prev_close")) * F.col("volume"), F.lit(0.0)),
        }
    )
    cols = {
        "sma20": full_mean("close", w, 20),
        "sma50": full_mean("close", w, 50),
        "_std20": full_std("close", w, 20),
        "_gain14": full_mean("_gain", w, 14),
        "_loss14": full_mean("_loss", w, 14),
        "_low14": full_min("low", w, 14),
        "_high14": full_max("high", w, 14),
        "atr14": full_mean("_tr", w, 14),
        "obv": F.sum("_obv_step").over(running(w)),
        "vwap": safe_div(F.sum("_tp_v").over(running(w)), F.sum("volume").over(running(w))),
        "_vol20": full_mean("volume", w, 20),
        "volatility20": full_std("ret", w, 20),
    }
    for n in extra_sma:
        cols[f"sma{n}"] = full_mean("close", w, n)
    df = df.withColumns(cols)
    df = df.withColumns(
        {
            "rsi14": rsi_expr(F.col("_gain14"), F.col("_loss14")),
            "bb_upper": F.col("sma20") + 2 * F.col("_std20"),
            "bb_lower": F.col("sma20") - 2 * F.col("_std20"),
            "stoch_k": 100 * safe_div(F.col("close") - F.col("_low14"), F.col("_high14") - F.col("_low14")),
            "volume_ratio": safe_div(F.col("volume"), F.col("_vol20")),
            "price_vs_sma20": 100 * safe_div(F.col("close") - F.col("sma20"), F.col("sma20")),
            "price_vs_sma50": 100 * safe_div(F.col("close") - F.col("sma50"), F.col("sma50")),
            "hl_spread": F.col("high") - F.col("low"),
            "oc_spread": F.col("close") - F.col("open"),
        }
    )
    df = df.withColumns(
        {
            "bb_width": F.col("bb_upper") - F.col("bb_lower"),
            "stoch_d": full_mean("stoch_k", w, 3),
            "bb_position_raw": safe_div(F.col("close") - F.col("bb_lower"), F.col("bb_upper") - F.col("bb_lower")),
        }
    )
    df = df.withColumn("bb_position", clip("bb_position_raw", 0.0, 1.0))
    return df.drop("_gain", "_loss", "_tr", "_tp_v", "_obv_step", "_std20", "_gain14", "_loss14", "_low14", "_high14", "_vol20")


INDICATOR_COLUMNS = [
    "sma20", "sma50", "ema12", "ema26", "rsi14", "macd", "macd_signal", "macd_hist",
    "bb_upper", "bb_lower", "bb_width", "bb_position", "stoch_k", "stoch_d", "atr14",
    "obv", "vwap", "volume_ratio", "price_vs_sma20", "price_vs_sma50", "volatility20",
    "hl_spread", "oc_spread",
]


def all_indicators(
    bars: DataFrame,
    key: str = "symbol",
    order: str = "trade_date",
    extra_sma: Sequence[int] = (),
    keep_lag: Sequence[str] = ("macd", "macd_signal"),
    only: Sequence[str] = (),
) -> DataFrame:
    """The standard indicator set appended to every bar.

    Besides the published columns it keeps ``prev_close``, ``ret``,
    ``log_ret``, ``bb_position_raw`` and the previous MACD values, which the
    signal operators read without another window.  With ``only``, the bars
    keep just these columns beside the averages, which takes much less time.
    """
    found = window_indicators(bars, key, order, extra_sma)
    return ema_columns(found.select(key, order, "close", *only) if only else found, MACD_STEPS, key, order, keep_lag)


def pivot_points(bars: DataFrame) -> DataFrame:
    """Classic floor pivots from each bar's own high, low and close."""
    p = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    rng = F.col("high") - F.col("low")
    return bars.select("symbol", "trade_date", p.alias("pivot"), rng.alias("_rng"), "high", "low").select(
        "symbol",
        "trade_date",
        "pivot",
        (2 * F.col("pivot") - F.col("low")).alias("r1"),
        (F.col("pivot") + F.col("_rng")).alias("r2"),
        (2 * F.col("pivot") - F.col("low") + F.col("_rng")).alias("r3"),
        (2 * F.col("pivot") - F.col("high")).alias("s1"),
        (F.col("pivot") - F.col("_rng")).alias("s2"),
        (2 * F.col("pivot") - F.col("high") - F.col("_rng")).alias("s3"),
    )


# Fibonacci retracement ratios, from the top of the range down.
FIB_RATIOS = [0.0, 0.236, 0.382, 0.5, 0.618, 0.786, 1.0]


def fibonacci_levels(bars: DataFrame, start=None, end=None) -> DataFrame:
    """Retracement levels over each symbol's range inside [start, end]."""
    b = bars
    if start is not None:
        b = b.filter(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        b = b.filter(F.col("trade_date") <= F.lit(end).cast("date"))
    rng = b.groupBy("symbol").agg(F.max("high").alias("hi"), F.min("low").alias("lo"))
    ratios = F.explode(F.array(*[F.lit(r) for r in FIB_RATIOS]))
    return rng.select("symbol", "hi", "lo", ratios.alias("ratio")).select(
        "symbol", "ratio", (F.col("hi") - F.col("ratio") * (F.col("hi") - F.col("lo"))).alias("level")
    )
