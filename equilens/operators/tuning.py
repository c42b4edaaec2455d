"""Search of strategy settings: indicator periods and exit rules.

The periods are data: one pass over the bars computes the indicators of every
setting side by side, and the exits are tried on the same signals.  Earlier bars
choose, later bars check; each part is a price series of its own, so neither
indicators nor positions reach across the split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.columns import full_mean, full_std, series_window
from equilens.operators import backtest as bt
from equilens.operators import signals as sig
from equilens.operators.indicators import ema_columns, rsi_expr

# The periods tried for each strategy: of both averages, or of its one indicator.
PERIODS = {
    "ma_crossover": ["5/20", "10/30", "20/50"],
    "rsi_reversion": ["7", "14", "21"],
    "macd_momentum": ["8/17", "12/26"],
    "bollinger": ["10", "20", "50"],
}
STOP_LOSSES = [0.03, 0.05, 0.10]
TAKE_PROFITS = [0.10, 0.15, 0.30]
MACD_SIGNAL = 9


def grid_signals(bars: DataFrame, periods: Mapping[str, Sequence[str]] = PERIODS, key: str = "symbol") -> DataFrame:
    """The signal of every strategy and period on every bar of each ``key``."""
    spans = {name: [tuple(int(n) for n in text.split("/")) for text in texts] for name, texts in periods.items()}
    w = series_window(key)
    change = F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))
    df = bars.select(key, "trade_date", "close", F.greatest(change, F.lit(0.0)).alias("gain"), F.greatest(-change, F.lit(0.0)).alias("loss"))

    values = {f"sma{n}": full_mean("close", w, n) for n in {n for pair in spans.get("ma_crossover", []) for n in pair}}
    for (n,) in spans.get("rsi_reversion", []):
        values[f"rsi{n}"] = rsi_expr(full_mean("gain", w, n), full_mean("loss", w, n))
    for (n,) in spans.get("bollinger", []):
        middle, width = full_mean("close", w, n), 2 * full_std("close", w, n)
        values |= {f"lower{n}": middle - width, f"upper{n}": middle + width}
    df = df.withColumns(values)
    df = df.withColumns({f"{name}_prev": F.lag(name).over(w) for name in ["close", *values]})

    steps, macds = {}, []
    for fast, slow in spans.get("macd_momentum", []):
        name = f"macd_{fast}_{slow}"
        steps |= {f"ema{n}": (f"ema{n}", "close", n, False) for n in (fast, slow)}
        steps |= {name: (name, f"ema{fast}-ema{slow}", 0, False), f"{name}_signal": (f"{name}_signal", name, MACD_SIGNAL, False)}
        macds += [name, f"{name}_signal"]
    if steps:
        df = ema_columns(df, list(steps.values()), key, keep_lag=macds)

    def with_previous(*names: str) -> list[F.Column]:
        return [F.col(n) for n in names] + [F.col(f"{n}_prev") for n in names]

    rules = {
        "ma_crossover": lambda fast, slow: sig.average_cross(*with_previous(f"sma{fast}", f"sma{slow}")),
        "rsi_reversion": lambda n: sig.rsi_return(*with_previous(f"rsi{n}")),
        "macd_momentum": lambda fast, slow: sig.macd_cross(*with_previous(f"macd_{fast}_{slow}", f"macd_{fast}_{slow}_signal")),
        "bollinger": lambda n: sig.band_touch(*with_previous("close", f"lower{n}", f"upper{n}")),
    }
    each = [
        F.struct(F.lit(name).alias("strategy"), F.lit(text).alias("periods"), rules[name](*span).cast("int").alias("signal"))
        for name in periods for text, span in zip(periods[name], spans[name], strict=True)
    ]
    return df.select(key, "trade_date", "close", F.inline(F.array(*each)))


def strategy_tuning(bars: DataFrame, split_date, periods: Mapping[str, Sequence[str]] = PERIODS) -> DataFrame:
    """Mean return of every setting before and after ``split_date``, and its rank by the first."""
    part = F.when(F.col("trade_date") < F.lit(split_date).cast("date"), "train").otherwise("test")
    series = bars.select(F.concat_ws(" ", part, "symbol").alias("symbol"), "trade_date", "close")
    exits = {f"{stop} {take}": (stop, take) for stop, take in product(STOP_LOSSES, TAKE_PROFITS)}
    signals = grid_signals(series, periods).withColumn("strategy", F.concat_ws(" ", "strategy", "periods"))
    states = bt.simulate(signals, [bt.BacktestParams(name, stop_loss=stop, take_profit=take) for name, (stop, take) in exits.items()])
    final = states.groupBy("run_id", "strategy", "symbol").agg((100 * (F.max_by("equity", "step") / F.first("initial_capital") - 1)).alias("gained"))
    means = final.groupBy("strategy", "run_id").agg(
        *[F.avg(F.when(F.startswith("symbol", F.lit(name)), F.col("gained"))).alias(f"{name}_return_pct") for name in ("train", "test")]
    )

    settings = [(f"{name} {text}", name, text, i, run, *exits[run]) for name in periods for i, text in enumerate(periods[name]) for run in exits]
    grid = bars.sparkSession.createDataFrame(settings, "key string, strategy string, periods string, place int, run_id string, stop_loss double, take_profit double")
    found = grid.join(means.withColumnRenamed("strategy", "key"), ["key", "run_id"], "left")
    best = Window.partitionBy("strategy").orderBy(F.round("train_return_pct", 6).desc_nulls_last(), "place", "stop_loss", "take_profit")
    return found.select(
        "strategy", "periods", "stop_loss", "take_profit", "train_return_pct", "test_return_pct", F.row_number().over(best).cast("int").alias("rank")
    )
