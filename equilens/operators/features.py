"""Model features, labels and the feature statistics that drive selection.

Features are window columns on the symbol partitioning (one exchange for all
of them) plus one grouped Arrow pass for the exponential averages.  Feature
statistics over the pooled rows are single aggregations: one ``agg`` for
variances or correlations, a long (feature, value) table grouped by feature
for quantiles and ANOVA, so the work is spread over tasks and only the
per-feature results are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.columns import full_mean, full_std, running, safe_div, series_window, trailing
from equilens.operators.indicators import MACD_STEPS, ema_columns, rsi_expr, window_indicators

COMPACT_FEATURES = ["return_1d", "return_5d", "rsi", "close_to_sma20", "close_to_sma50", "volatility", "volume_ratio"]


def compact_features(bars: DataFrame) -> DataFrame:
    """The seven compact model features per bar (NULL until windows fill)."""
    w = series_window()
    prev = F.lag("close").over(w)
    d = F.coalesce(F.col("close") - prev, F.lit(0.0))
    df = bars.withColumns(
        {
            "return_1d": safe_div(F.col("close"), prev) - 1,
            "return_5d": safe_div(F.col("close"), F.lag("close", 5).over(w)) - 1,
            "_gain": F.greatest(d, F.lit(0.0)),
            "_loss": F.greatest(-d, F.lit(0.0)),
        }
    )
    df = df.withColumns(
        {
            "rsi": rsi_expr(full_mean("_gain", w, 14), full_mean("_loss", w, 14), epsilon=1e-10),
            "close_to_sma20": safe_div(F.col("close"), full_mean("close", w, 20)),
            "close_to_sma50": safe_div(F.col("close"), full_mean("close", w, 50)),
            "volatility": full_std("return_1d", w, 20),
            "volume_ratio": safe_div(F.col("volume"), full_mean("volume", w, 20)),
        }
    )
    return df.drop("_gain", "_loss")


def training_labels(bars: DataFrame, volatility: str = "volatility20") -> DataFrame:
    """Forward labels per bar; NULL (not HOLD) when the future or the volatility is missing.

    ``bars`` must carry ``volatility20`` (20-return sample deviation).
    """
    w = series_window()
    f5 = safe_div(F.lead("close", 5).over(w), F.col("close")) - 1
    f3 = safe_div(F.lead("close", 3).over(w), F.col("close")) - 1
    df = bars.withColumns({"_f5": f5, "_f3": f3, "price_target": F.lead("close", 5).over(w)})
    v = F.col(volatility)
    adaptive = (
        F.when(F.col("_f5").isNull() | v.isNull(), F.lit(None))
        .when(F.col("_f5") > 1.5 * v, 2)
        .when(F.col("_f5") < -1.5 * v, 0)
        .otherwise(1)
    )
    fixed = F.when(F.col("_f3").isNull(), F.lit(None)).when(F.col("_f3") > 0.02, 2).when(F.col("_f3") < -0.02, 0).otherwise(1)
    return df.withColumns({"adaptive_label": adaptive.cast("int"), "fixed_label": fixed.cast("int")}).drop("_f5", "_f3")


ADJUSTED_EMA_STEPS = [(f"ema_adj_{n}", "close", n, True) for n in (5, 10, 20, 50)]


def ml_features(bars: DataFrame) -> DataFrame:
    """The full engineered feature table per bar, forward filled (never back filled).

    Price, moving-average, volatility, momentum, volume, oscillator, regime,
    lag and calendar features; infinities cannot arise (divisions are NULL
    safe) and each column carries its last known value over gaps.
    """
    w = series_window()
    base = window_indicators(bars)
    c = F.col
    df = base.withColumns(
        {
            "f_return": c("ret"),
            "f_log_return": c("log_ret"),
            "f_return_sq": c("ret") * c("ret"),
            "f_return_abs": F.abs(c("ret")),
            "f_high_low": safe_div(c("high"), c("low")),
            "f_close_open": safe_div(c("close"), c("open")),
            "f_high_close": safe_div(c("high"), c("close")),
            "f_low_close": safe_div(c("low"), c("close")),
            "f_range_pct": safe_div(c("high") - c("low"), c("close")),
            "f_body_pct": safe_div(c("close") - c("open"), c("open")),
        }
    )
    cols: dict[str, Column] = {}
    for n in (5, 10, 20, 50):
        cols[f"f_sma_{n}"] = full_mean("close", w, n)
        cols[f"f_volume_sma_{n}"] = full_mean("volume", w, n)
    for n in (5, 10, 20):
        cols[f"f_volatility_{n}"] = full_std("ret", w, n)
    for n in (5, 10, 15, 20):
        cols[f"f_momentum_{n}"] = safe_div(c("close"), F.lag("close", n).over(w)) - 1
    prev_v = F.lag("volume").over(w)
    cols["f_volume_change"] = safe_div(c("volume") - prev_v, prev_v)
    cols["f_obv_change"] = safe_div(c("obv") - F.lag("obv").over(w), F.lag("obv").over(w))
    cols["f_volume_ratio"] = c("volume_ratio")
    cols["f_price_volume"] = c("close") * c("volume")
    cols["f_rsi"] = c("rsi14")
    cols["f_rsi_change"] = c("rsi14") - F.lag("rsi14").over(w)
    cols["f_rsi_sma_10"] = full_mean("rsi14", w, 10)
    cols["f_rsi_oversold"] = (c("rsi14") < 30).cast("int")
    cols["f_rsi_overbought"] = (c("rsi14") > 70).cast("int")
    full = F.count("close").over(trailing(w, 20)) == 20
    cols["f_support"] = F.when(full, F.min("low").over(trailing(w, 20)))
    cols["f_resistance"] = F.when(full, F.max("high").over(trailing(w, 20)))
    for lag in (1, 2, 3, 5):
        cols[f"f_close_lag_{lag}"] = F.lag("close", lag).over(w)
        cols[f"f_volume_lag_{lag}"] = F.lag("volume", lag).over(w).cast("double")
        cols[f"f_return_lag_{lag}"] = F.lag("ret", lag).over(w)
    cols["f_weekday"] = F.weekday("trade_date")
    cols["f_month"] = F.month("trade_date")
    cols["f_quarter"] = F.quarter("trade_date")
    df = df.withColumns(cols)
    df = df.withColumns(
        {
            **{f"f_close_sma_{n}": safe_div(c("close"), c(f"f_sma_{n}")) for n in (5, 10, 20, 50)},
            **{f"f_volatility_ratio_{n}": safe_div(c(f"f_volatility_{n}"), full_mean(f"f_volatility_{n}", w, 50)) for n in (5, 10, 20)},
            **{f"f_roc_{n}": c(f"f_momentum_{n}") for n in (5, 10, 15, 20)},
            "f_support_dist": safe_div(c("close") - c("f_support"), c("close")),
            "f_resistance_dist": safe_div(c("f_resistance") - c("close"), c("close")),
            "f_trend_20": F.when(c("close") > c("sma20"), 1).otherwise(-1),
            "f_trend_50": F.when(c("close") > c("sma50"), 1).otherwise(-1),
        }
    )
    df = df.withColumn("f_regime", (c("f_trend_20") + c("f_trend_50")) / 2.0)
    df = ema_columns(df, [*MACD_STEPS, *ADJUSTED_EMA_STEPS], keep_lag=("macd", "macd_signal"))
    df = df.withColumns(
        {
            **{f"f_ema_adj_{n}": c(f"ema_adj_{n}") for n in (5, 10, 20, 50)},
            "f_macd_gap": c("macd") - c("macd_signal"),
            "f_macd_change": c("macd") - c("macd_prev"),
            "f_macd_cross_up": ((c("macd") > 0) & (c("macd_prev") <= 0)).cast("int"),
            "f_rsi_x_macd": c("rsi14") * c("macd"),
        }
    )
    feats = sorted(x for x in df.columns if x.startswith("f_"))
    filled = forward_fill(df.select("symbol", "trade_date", "close", *feats), feats)
    return filled


def forward_fill(df: DataFrame, cols: Sequence[str], key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Carry each column's last non-NULL value forward within ``key`` (no back fill)."""
    w = running(series_window(key, order))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def pooled_rows(features: DataFrame, label: str = "fixed_label", cols: Sequence[str] = COMPACT_FEATURES) -> DataFrame:
    """Rows with a label and every feature present, all symbols together."""
    cond = F.col(label).isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def long_features(rows: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., feature, x): one row per input row and feature."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols]))
    return rows.select(*keep, stack.alias("_f")).select(*keep, "_f.feature", "_f.x")


def variance_filter(rows: DataFrame, cols: Sequence[str] = COMPACT_FEATURES, threshold: float = 0.01) -> DataFrame:
    agg = rows.agg(*[F.var_samp(c).alias(c) for c in cols])
    return long_features(agg, cols).select(
        "feature", F.col("x").alias("variance"), F.coalesce(F.col("x") >= threshold, F.lit(False)).alias("kept")
    )


def correlation_filter(rows: DataFrame, cols: Sequence[str] = COMPACT_FEATURES, threshold: float = 0.95) -> DataFrame:
    """Drop a feature whose |r| with any earlier feature exceeds ``threshold``
    (earlier features count even when they are dropped themselves)."""
    pairs = {(a, b): F.corr(a, b) for i, b in enumerate(cols) for a in cols[:i]}
    agg = rows.agg(*[v.alias(f"{a}__{b}") for (a, b), v in pairs.items()])
    exprs = []
    for i, b in enumerate(cols):
        if i == 0:
            m = F.lit(None).cast("double")
        else:
            m = F.greatest(*[F.abs(F.col(f"{a}__{b}")) for a in cols[:i]]) if i > 1 else F.abs(F.col(f"{cols[0]}__{b}"))
        exprs.append(F.struct(F.lit(b).alias("feature"), m.alias("max_abs_r"), F.lit(i).alias("_i")))
    out = agg.select(F.explode(F.array(*exprs)).alias("_r")).select("_r.*")
    kept = F.col("max_abs_r").isNull() | (F.col("max_abs_r") <= threshold)
    return out.select("feature", "max_abs_r", kept.alias("kept"))


def anova_f(rows: DataFrame, label: str = "fixed_label", cols: Sequence[str] = COMPACT_FEATURES) -> DataFrame:
    """One-way ANOVA F statistic of each feature across the label's classes."""
    long = long_features(rows, cols, keep=[label])
    per_class = long.groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.var_pop("x").alias("v")
    )
    tot = per_class.groupBy("feature").agg(
        F.sum("n").alias("N"),
        F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"),
        F.collect_list(F.struct("n", "m", "v")).alias("_cls"),
    )
    between = F.aggregate("_cls", F.lit(0.0), lambda acc, s: acc + s["n"] * (s["m"] - F.col("grand")) * (s["m"] - F.col("grand")))
    within = F.aggregate("_cls", F.lit(0.0), lambda acc, s: acc + s["n"] * s["v"])
    f = safe_div(between / (F.col("k") - 1), within / (F.col("N") - F.col("k")))
    return tot.select("feature", f.alias("f_score"))


def select_k_best(rows: DataFrame, k: int = 50, label: str = "fixed_label", cols: Sequence[str] = COMPACT_FEATURES) -> DataFrame:
    scores = anova_f(rows, label, cols)
    rank = F.row_number().over(Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("feature"))).cast("int")
    return scores.withColumn("rank", rank).withColumn("kept", F.col("rank") <= k)


def mutual_information(rows: DataFrame, label: str = "fixed_label", cols: Sequence[str] = COMPACT_FEATURES, bins: int = 10) -> DataFrame:
    """Binned mutual information (nats) between each feature and the label.

    Features are cut into ``bins`` equal-frequency bins (approximate
    quantiles), then MI = sum p(b, c) log(p(b, c) / (p(b) p(c))) from one
    grouped count per (feature, bin, class).
    """
    qs = [(i + 1) / bins for i in range(bins - 1)]
    cuts = rows.agg(*[F.percentile_approx(c, qs, 10000).alias(c) for c in cols])
    long = long_features(rows, cols, keep=[label])
    edges = cuts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("_cuts")) for c in cols])).alias("_e")).select("_e.*")
    binned = long.join(F.broadcast(edges), "feature").withColumn(
        "_bin", F.aggregate("_cuts", F.lit(0), lambda acc, c: acc + F.when(F.col("x") > c, 1).otherwise(0))
    )
    joint = binned.groupBy("feature", "_bin", label).agg(F.count(F.lit(1)).alias("_n"))
    w_f = Window.partitionBy("feature")
    p = joint.withColumns(
        {
            "_total": F.sum("_n").over(w_f),
            "_nb": F.sum("_n").over(Window.partitionBy("feature", "_bin")),
            "_nc": F.sum("_n").over(Window.partitionBy("feature", label)),
        }
    )
    term = (F.col("_n") / F.col("_total")) * F.log(F.col("_n") * F.col("_total") / (F.col("_nb") * F.col("_nc")))
    return p.groupBy("feature").agg(F.sum(term).alias("mutual_information"))


def time_split(rows: DataFrame, train_share: float = 0.8, min_rows: int = 100) -> DataFrame:
    """Tag each row train (first floor(0.8 n) of its symbol by date) or test;
    symbols with fewer than ``min_rows`` rows are dropped."""
    w = series_window()
    df = rows.withColumns({"_k": F.row_number().over(w), "_n": F.count(F.lit(1)).over(Window.partitionBy("symbol"))})
    df = df.filter(F.col("_n") >= min_rows)
    split = F.when(F.col("_k") <= F.floor(F.col("_n") * train_share), "train").otherwise("test")
    return df.withColumn("split", split).drop("_k", "_n")


def scale_parameters(train_rows: DataFrame, cols: Sequence[str] = COMPACT_FEATURES) -> DataFrame:
    """Standard (mean, population deviation) and robust (median, IQR with linear
    interpolation) parameters per feature, grouped by feature."""
    long = long_features(train_rows, cols)
    return long.groupBy("feature").agg(
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"),
        F.percentile("x", 0.5).alias("median"),
        (F.percentile("x", 0.75) - F.percentile("x", 0.25)).alias("iqr"),
    )


def rule_predictions(signals: DataFrame, labels: DataFrame) -> DataFrame:
    """Bars with a rule signal and a fixed label; prediction BUY 2, HOLD 1, SELL 0.

    When both are the same frame (signal and label columns on one row) no
    join is needed.
    """
    pred = F.when(F.col("signal") == "BUY", 2).when(F.col("signal") == "SELL", 0).otherwise(1)
    if signals is labels:
        return signals.filter(F.col("fixed_label").isNotNull()).select(
            "symbol", "trade_date", "signal", "confidence", pred.alias("prediction"), F.col("fixed_label").alias("label")
        )
    s = signals.select("symbol", "trade_date", "signal", "confidence", pred.alias("prediction"))
    lab = labels.filter(F.col("fixed_label").isNotNull()).select("symbol", "trade_date", F.col("fixed_label").alias("label"))
    return s.join(lab, ["symbol", "trade_date"])


def classification_metrics(pred: DataFrame, classes: Sequence[int] = (0, 1, 2)) -> DataFrame:
    """Per-class precision, recall, F1 and support, their support-weighted
    means, and accuracy on every row; undefined ratios are 0."""
    c = F.col
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(c("label") == c("prediction")).alias("_ok")]
    for k in classes:
        aggs += [
            F.count_if((c("label") == k) & (c("prediction") == k)).alias(f"_tp{k}"),
            F.count_if(c("prediction") == k).alias(f"_pp{k}"),
            F.count_if(c("label") == k).alias(f"_s{k}"),
        ]
    agg = pred.agg(*aggs)
    rows = []
    for k in classes:
        p = F.coalesce(safe_div(c(f"_tp{k}"), c(f"_pp{k}")), F.lit(0.0))
        r = F.coalesce(safe_div(c(f"_tp{k}"), c(f"_s{k}")), F.lit(0.0))
        f1 = F.coalesce(safe_div(2 * p * r, p + r), F.lit(0.0))
        rows.append((str(k), p, r, f1, c(f"_s{k}")))
    n = c("_n")
    wp = sum(r[1] * r[4] for r in rows) / n
    wr = sum(r[2] * r[4] for r in rows) / n
    wf = sum(r[3] * r[4] for r in rows) / n
    rows.append(("weighted", wp, wr, wf, n))
    acc = F.coalesce(safe_div(c("_ok"), n), F.lit(0.0))
    structs = [
        F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"), acc.alias("accuracy"))
        for name, p, r, f, s in rows
    ]
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


# Confidence levels of the sweep: strictly above each, except the last (at or above).
SWEEP_ABOVE = [0.40, 0.45, 0.50, 0.55, 0.60]
SWEEP_AT_LEAST = [0.70]


def confidence_sweep(pred: DataFrame) -> DataFrame:
    c = F.col
    levels = [(t, c("confidence") > t) for t in SWEEP_ABOVE] + [(t, c("confidence") >= t) for t in SWEEP_AT_LEAST]
    aggs = [F.count(F.lit(1)).alias("_all"), F.avg("confidence").alias("mean_confidence")]
    for i, (_, cond) in enumerate(levels):
        aggs += [F.count_if(cond).alias(f"_n{i}"), F.count_if(cond & (c("label") == c("prediction"))).alias(f"_ok{i}")]
    agg = pred.agg(*aggs)
    structs = [
        F.struct(
            F.lit(t).alias("threshold"),
            safe_div(c(f"_ok{i}"), c(f"_n{i}")).alias("accuracy"),
            c(f"_n{i}").alias("count"),
            safe_div(c(f"_n{i}"), c("_all")).alias("coverage"),
            c("mean_confidence").alias("mean_confidence"),
        )
        for i, (t, _) in enumerate(levels)
    ]
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*").filter(F.col("count") > 0)
