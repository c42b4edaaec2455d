"""Signals and patterns evaluated on every bar of the indicator table.

Every rule is a ``when`` chain or a sum of ``when`` columns over columns that
``all_indicators`` already holds, so this layer adds no exchange except the
few extra lags, which reuse the symbol partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.functions.columns import safe_div, series_window, stable, trailing


def _vote(up: Column, down: Column) -> Column:
    return F.when(up, 1).when(down, -1).otherwise(0)


def vote_signal(ind: DataFrame) -> DataFrame:
    """Five-indicator vote: score, direction and strength per bar."""
    c = F.col
    s20, s50 = stable("sma20"), stable("sma50")
    close, lower, upper = stable("close"), stable("bb_lower"), stable("bb_upper")
    votes = [
        _vote(c("rsi14") < 30, c("rsi14") > 70),
        _vote(c("macd") > c("macd_signal"), c("macd") < c("macd_signal")),
        _vote(s20 > s50, s20 < s50),
        _vote(close < lower, close > upper),
        _vote(c("stoch_k") < 20, c("stoch_k") > 80),
    ]
    score = votes[0] + votes[1] + votes[2] + votes[3] + votes[4]
    return (
        ind.withColumn("score", score.cast("int"))
        .withColumn("direction", F.when(c("score") >= 2, 1).when(c("score") <= -2, -1).otherwise(0).cast("int"))
        .withColumn("strength", (20 * F.abs(c("score"))).cast("int"))
    )


def indicator_status(ind: DataFrame) -> DataFrame:
    c = F.col
    pos = F.when(c("bb_width") == 0, F.lit(0.5)).otherwise(c("bb_position"))
    return ind.withColumns(
        {
            "rsi_status": F.when(c("rsi14") > 70, "overbought").when(c("rsi14") < 30, "oversold").when(c("rsi14").isNotNull(), "neutral"),
            "macd_status": F.when(c("macd").isNull() | c("macd_signal").isNull(), F.lit(None))
            .when(c("macd") > c("macd_signal"), "bullish")
            .otherwise("bearish"),
            "band_status": F.when(pos > 0.8, "upper").when(pos < 0.2, "lower").otherwise("middle"),
            "volume_status": F.when(c("volume_ratio") > 1.5, "high").when(c("volume_ratio") < 0.5, "low").otherwise("normal"),
        }
    )


def confidence_signal(ind: DataFrame) -> DataFrame:
    """Three-factor (RSI, MACD, band position) call with confidence in [0.25, 0.85].

    Each factor yields (score, confidence, strength); the first matching branch
    wins and a NULL input takes the last one.  No random jitter.
    """
    c = F.col
    rsi = c("rsi14")
    rsi_score = F.when(rsi < 25, 2.0).when(rsi < 35, 1.0).when(rsi > 75, -2.0).when(rsi > 65, -1.0).otherwise(0.0)
    rsi_conf = F.when(rsi < 25, 0.75).when(rsi < 35, 0.55).when(rsi > 75, 0.75).when(rsi > 65, 0.55).otherwise(0.35)
    rsi_strength = F.when(rsi < 25, "strong").when(rsi < 35, "moderate").when(rsi > 75, "strong").when(rsi > 65, "moderate").otherwise("weak")

    macd_score = F.when(c("macd") > c("macd_signal"), 1.0).otherwise(-1.0)
    macd_gap = F.abs(c("macd") - c("macd_signal")) > 0.01 * c("close")
    macd_conf = F.when(macd_gap, 0.65).otherwise(0.45)
    macd_strength = F.when(macd_gap, "moderate").otherwise("weak")

    bp = c("bb_position")
    bb_score = F.when(bp < 0.1, 1.0).when(bp < 0.3, 0.5).when(bp > 0.9, -1.0).when(bp > 0.7, -0.5).otherwise(0.0)
    bb_conf = F.when(bp < 0.1, 0.70).when(bp < 0.3, 0.50).when(bp > 0.9, 0.70).when(bp > 0.7, 0.50).otherwise(0.30)
    bb_strength = F.when(bp < 0.1, "moderate").when(bp < 0.3, "weak").when(bp > 0.9, "moderate").when(bp > 0.7, "weak").otherwise("neutral")

    vr = c("volume_ratio")
    vol_adj = F.when(vr > 2, 0.20).when(vr > 1.5, 0.10).when(vr > 1, 0.05).otherwise(-0.10)

    df = ind.withColumns(
        {
            "_s": rsi_score + macd_score + bb_score,
            "_c1": F.least(rsi_conf + vol_adj, F.lit(0.95)),
            "_c2": F.least(macd_conf + vol_adj, F.lit(0.95)),
            "_c3": F.least(bb_conf + vol_adj, F.lit(0.95)),
            "_strong": (rsi_strength == "strong").cast("int"),
            "_moderate": (rsi_strength == "moderate").cast("int") + (macd_strength == "moderate").cast("int") + (bb_strength == "moderate").cast("int"),
        }
    )
    weak_all = (c("_strong") == 0) & (c("_moderate") < 2)
    for name in ["_c1", "_c2", "_c3"]:
        df = df.withColumn(name, F.when(weak_all, F.greatest(c(name) - 0.15, F.lit(0.2))).otherwise(c(name)))
    signal = F.when(c("_s") >= 2, "BUY").when(c("_s") <= -2, "SELL").otherwise("HOLD")
    mean_conf = (c("_c1") + c("_c2") + c("_c3")) / 3.0
    conf = F.when(signal == "HOLD", mean_conf * 0.8).when(F.abs(c("_s")) >= 3, mean_conf * 1.1).otherwise(mean_conf)
    return (
        df.withColumn("signal", signal)
        .withColumn("score", c("_s"))
        .withColumn("confidence", F.least(F.greatest(conf, F.lit(0.25)), F.lit(0.85)))
        .drop("_s", "_c1", "_c2", "_c3", "_strong", "_moderate")
    )


def factor_signal(ind: DataFrame, min_bars: int = 30) -> DataFrame:
    """Six-factor call with confidence in percent; symbols need ``min_bars`` bars of history."""
    c = F.col
    w = series_window()
    df = ind.withColumns({"_n": F.row_number().over(w), "_c4": F.lag("close", 4).over(w)})
    rsi = c("rsi14")
    buy = F.lit(0)
    sell = F.lit(0)
    score = F.lit(50.0)
    # RSI
    buy = buy + F.when(rsi < 30, 2).otherwise(0)
    sell = sell + F.when(rsi > 70, 2).otherwise(0)
    score = score + F.when((rsi < 30) | (rsi > 70), 10.0).otherwise(0.0) + F.when((rsi >= 40) & (rsi <= 60), 5.0).otherwise(0.0)
    # Close against SMA20
    above = c("close") > c("sma20")
    buy = buy + F.when(c("sma20").isNotNull() & above, 1).otherwise(0)
    sell = sell + F.when(c("sma20").isNotNull() & ~above, 1).otherwise(0)
    far = F.abs(safe_div(c("close") - c("sma20"), c("sma20"))) > 0.02
    score = score + F.when(c("sma20").isNotNull() & far, 5.0).otherwise(0.0)
    # MACD and its cross
    m, s, mp, sp = c("macd"), c("macd_signal"), c("macd_prev"), c("macd_signal_prev")
    have = m.isNotNull() & s.isNotNull()
    bull = have & (m > s)
    bear = have & ~(m > s)
    fresh_bull = bull & mp.isNotNull() & sp.isNotNull() & (mp <= sp)
    fresh_bear = bear & mp.isNotNull() & sp.isNotNull() & (mp >= sp)
    buy = buy + F.when(bull, 1).otherwise(0) + F.when(fresh_bull, 1).otherwise(0)
    sell = sell + F.when(bear, 1).otherwise(0) + F.when(fresh_bear, 1).otherwise(0)
    score = score + F.when(fresh_bull | fresh_bear, 10.0).otherwise(0.0)
    # Change against the close four bars back
    chg = safe_div(c("close") - c("_c4"), c("_c4"))
    buy = buy + F.when(chg > 0.03, 1).otherwise(0)
    sell = sell + F.when(chg < -0.03, 1).otherwise(0)
    score = score + F.when((chg > 0.03) | (chg < -0.03), 5.0).otherwise(0.0)
    # Volume confirmation
    hv = c("volume_ratio") > 1.5
    buy = buy + F.when(hv & (c("close") > c("prev_close")), 1).otherwise(0)
    sell = sell + F.when(hv & ~(c("close") > c("prev_close")), 1).otherwise(0)
    score = score + F.when(hv, 5.0).otherwise(0.0)
    # Unclipped band position
    bp = c("bb_position_raw")
    buy = buy + F.when(bp < 0.2, 1).otherwise(0)
    sell = sell + F.when(bp > 0.8, 1).otherwise(0)
    score = score + F.when((bp < 0.2) | (bp > 0.8), 5.0).otherwise(0.0)

    df = df.withColumns({"buy_votes": buy.cast("int"), "sell_votes": sell.cast("int"), "_score": score})
    total = c("buy_votes") + c("sell_votes")
    r = c("buy_votes") / total
    signal = F.when(total == 0, "HOLD").when(r > 0.6, "BUY").when(r < 0.4, "SELL").otherwise("HOLD")
    conf = (
        F.when(total == 0, F.lit(50.0))
        .when((r > 0.6) | (r < 0.4), F.least(F.lit(90.0), c("_score") + 50 * F.abs(r - 0.5)))
        .otherwise(F.least(F.lit(80.0), c("_score")))
    )
    return (
        df.filter(c("_n") >= min_bars)
        .withColumn("signal", signal)
        .withColumn("confidence", F.least(F.greatest(conf, F.lit(40.0)), F.lit(95.0)))
        .drop("_n", "_c4", "_score")
    )


def _crosses_above(a: Column, b: Column, ap: Column, bp: Column) -> Column:
    return a.isNotNull() & b.isNotNull() & ap.isNotNull() & bp.isNotNull() & (a > b) & (ap <= bp)


def _crosses_below(a: Column, b: Column, ap: Column, bp: Column) -> Column:
    return a.isNotNull() & b.isNotNull() & ap.isNotNull() & bp.isNotNull() & (a < b) & (ap >= bp)


STRATEGIES = ["ma_crossover", "rsi_reversion", "macd_momentum", "bollinger"]


def either(buy: Column, sell: Column) -> Column:
    """A strategy's signal: +1, -1 or 0."""
    return F.when(buy, 1).when(sell, -1).otherwise(0)


def average_cross(fast: Column, slow: Column, fast_before: Column, slow_before: Column) -> Column:
    now, before = (stable(fast), stable(slow)), (stable(fast_before), stable(slow_before))
    return either(_crosses_above(*now, *before), _crosses_below(*now, *before))


def rsi_return(rsi: Column, rsi_before: Column) -> Column:
    low, high = F.lit(30.0), F.lit(70.0)
    return either(_crosses_below(rsi, low, rsi_before, low), _crosses_above(rsi, high, rsi_before, high))


def macd_cross(macd: Column, signal: Column, macd_before: Column, signal_before: Column) -> Column:
    return either(_crosses_above(macd, signal, macd_before, signal_before), _crosses_below(macd, signal, macd_before, signal_before))


def band_touch(close: Column, lower: Column, upper: Column, close_before: Column, lower_before: Column, upper_before: Column) -> Column:
    now, before = stable(close), stable(close_before)
    return either(
        (now <= stable(lower)) & (before > stable(lower_before)),
        (now >= stable(upper)) & (before < stable(upper_before)),
    )


def strategy_signals_wide(ind: DataFrame) -> DataFrame:
    """The four backtest strategies' +1 / -1 / 0 signals as columns.

    ``ind`` must carry sma10 and sma30 (``all_indicators(extra_sma=(10, 30))``).
    """
    c = F.col
    w = series_window()
    lag = {name: F.lag(name).over(w) for name in ["sma10", "sma30", "rsi14", "close", "bb_lower", "bb_upper"]}
    df = ind.withColumns({f"_{k}_p": v for k, v in lag.items()})

    def p(name: str) -> Column:
        return c(f"_{name}_p")

    df = df.withColumns(
        {
            "sig_ma_crossover": average_cross(c("sma10"), c("sma30"), p("sma10"), p("sma30")),
            "sig_rsi_reversion": rsi_return(c("rsi14"), p("rsi14")),
            "sig_macd_momentum": macd_cross(c("macd"), c("macd_signal"), c("macd_prev"), c("macd_signal_prev")),
            "sig_bollinger": band_touch(c("close"), c("bb_lower"), c("bb_upper"), p("close"), p("bb_lower"), p("bb_upper")),
        }
    )
    return df.drop(*[f"_{k}_p" for k in lag])


def strategy_signals_long(ind: DataFrame) -> DataFrame:
    """One row per bar and strategy: (symbol, trade_date, strategy, signal)."""
    wide = strategy_signals_wide(ind)
    stack = F.explode(
        F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(f"sig_{s}").alias("signal")) for s in STRATEGIES])
    )
    return wide.select("symbol", "trade_date", "close", stack.alias("_s")).select(
        "symbol", "trade_date", "close", "_s.strategy", F.col("_s.signal").cast("int").alias("signal")
    )


def chart_patterns(ind: DataFrame) -> DataFrame:
    """Golden / death crosses, RSI divergence and level breaks per bar.

    ``ind`` must carry sma200 (``all_indicators(extra_sma=(200,))``).
    """
    c = F.col
    w = series_window()
    w20 = trailing(w, 20)
    df = ind.withColumns(
        {
            "_s50p": F.lag("sma50").over(w),
            "_s200p": F.lag("sma200").over(w),
            "_first_close": F.first("close").over(w20),
            "_first_rsi": F.first("rsi14").over(w20),
            "_n20": F.count("close").over(w20),
            "_hi20": F.max("high").over(w20),
            "_lo20": F.min("low").over(w20),
        }
    )
    rsi_up = F.coalesce(c("rsi14") > c("_first_rsi"), F.lit(False))
    price_up = F.coalesce(c("close") > c("_first_close"), F.lit(False))
    enough = c("_n20") >= 10
    return df.withColumns(
        {
            "golden_cross": _crosses_above(stable("sma50"), stable("sma200"), stable("_s50p"), stable("_s200p")),
            "death_cross": _crosses_below(stable("sma50"), stable("sma200"), stable("_s50p"), stable("_s200p")),
            "bullish_divergence": rsi_up & ~price_up,
            "bearish_divergence": price_up & ~rsi_up,
            "breakout": enough & F.coalesce(c("close") > 0.98 * c("_hi20"), F.lit(False)),
            "breakdown": enough & F.coalesce(c("close") < 1.02 * c("_lo20"), F.lit(False)),
        }
    ).drop("_s50p", "_s200p", "_first_close", "_first_rsi", "_n20", "_hi20", "_lo20")


def trade_levels(signal: Column, close: Column) -> dict[str, Column]:
    """Entry, stop and target as multiples of the close and the entry."""
    entry = F.when(signal == "BUY", close * 0.995).when(signal == "SELL", close * 1.005).otherwise(close)
    stop_m = F.when(signal == "BUY", 0.95).when(signal == "SELL", 1.05).otherwise(0.95)
    target_m = F.when(signal == "BUY", 1.10).when(signal == "SELL", 0.90).otherwise(1.05)
    return {"entry": entry, "stop": entry * stop_m, "target": entry * target_m}


def volatility_risk(vol_pct: Column) -> Column:
    return F.when(vol_pct > 30, "High").when(vol_pct > 20, "Medium").otherwise("Low")


__all__ = [
    "vote_signal", "indicator_status", "confidence_signal", "factor_signal", "strategy_signals_wide",
    "strategy_signals_long", "chart_patterns", "trade_levels", "volatility_risk", "STRATEGIES",
]
