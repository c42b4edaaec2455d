"""Model jobs: train the signal model, score the latest bars, importances,
Shapley attributions and their summaries, the price regressor, the
walk-forward forest search and minority oversampling."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import series_window, trailing
from equilens.functions.json_columns import indicators_to_json
from equilens.operators import features as fe
from equilens.operators import models as mdl
from equilens.operators import retraining
from equilens.operators.forest_grid import grid_hits
from equilens.operators.forest_growth import grow_trees
from equilens.operators.oversample import oversample as smote
from equilens.plans import features as feature_plans
from equilens.plans import sentiment as sentiment_plans
from equilens.plans.common import indicators
from equilens.session import scratch_path
from equilens.sources import sinks

KEY = ["symbol", "trade_date"]


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pooled compact rows with ``label`` (the fixed label) and ``split``."""
    rows = feature_plans.pooled(spark, root).withColumn("label", F.col("fixed_label"))
    return fe.time_split(rows)


def validation_split(train: DataFrame, share: float) -> DataFrame:
    """Tag the last ``share`` of each symbol's training rows (by date) ``part = 'validate'``."""
    w = series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    k = F.row_number().over(w)
    return train.withColumn("part", F.when(k > F.floor(n * (1 - share)), "validate").otherwise("fit"))


def selected_features(train: DataFrame, cols: list[str], most: int = 50, label: str = "label") -> list[str]:
    """The ``most`` telling of the features that pass the variance and correlation
    rules, judged by the rows given: pass training rows only."""
    varied = {r["feature"] for r in fe.variance_filter(train, cols).filter("kept").collect()}
    if not varied:
        raise ValueError("no feature passes the variance rule")
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(train).select("_v")
    related = np.abs(np.tril(Correlation.corr(vectors, "_v").first()[0].toArray(), -1))  # with earlier features only
    apart = [c for c, r in zip(cols, np.nan_to_num(related).max(axis=1), strict=True) if r <= 0.95 and c in varied]
    best = fe.select_k_best(train, most, label, apart).filter("kept").orderBy("rank")
    return [r["feature"] for r in best.collect()]


def data_version(rows: DataFrame, features=fe.COMPACT_FEATURES) -> str:
    """A name for the model that these rows give: it changes when any of them does."""
    mark = F.bit_xor(F.xxhash64(*KEY, "label", "split", *features))
    return rows.agg(F.concat_ws("-", F.count(F.lit(1)), F.lower(F.hex(mark)))).first()[0]


def fit(spark: SparkSession, root: str, settings: mdl.EnsembleSettings = mdl.COMPACT, path: str | None = None):
    """Fit and save the signal model on the tables as they are now.

    Returns (model, saved path, split-tagged rows).
    """
    rows = model_rows(spark, root).checkpoint()
    train = validation_split(rows.filter(F.col("split") == "train"), settings.validation_share)
    model = mdl.fit_signal_model(
        train.filter(F.col("part") == "fit"), fe.COMPACT_FEATURES, settings, validation=train.filter(F.col("part") == "validate")
    )
    model.version = data_version(rows)
    path = path or scratch_path(spark, "signal-model")
    model.save(spark, path)
    return model, path, rows


def full_features(spark: SparkSession, root: str) -> DataFrame:
    """Every engineered and sentiment feature of each bar; names start with ``f_``."""
    news = feature_plans.sentiment_features(spark, root)
    news = news.select(*KEY, *[F.col(c).alias(f"f_news_{c}") for c in news.columns if c not in KEY])
    return feature_plans.ml_features(spark, root).join(news, KEY)


def fit_full(spark: SparkSession, root: str, path: str, settings: mdl.EnsembleSettings = mdl.FULL):
    """Fit and save the full-feature model, which learns the adaptive label.

    Returns (model, split-tagged rows, features of every bar).
    """
    table = full_features(spark, root).join(feature_plans.training_labels(spark, root).select(*KEY, "adaptive_label"), KEY).checkpoint()
    names = [c for c in table.columns if c.startswith("f_")]
    filled = table.filter("adaptive_label IS NOT NULL").agg(*[F.count(c).alias(c) for c in names]).first()
    names = [c for c in names if filled[c]]
    rows = fe.pooled_rows(table, "adaptive_label", names).withColumn("label", F.col("adaptive_label"))
    rows = fe.time_split(rows).checkpoint()
    train = validation_split(rows.filter("split = 'train'"), settings.validation_share).checkpoint()
    fitted = train.filter("part = 'fit'")
    features = selected_features(fitted, names)
    model = mdl.fit_signal_model(fitted, features, settings, validation=train.filter("part = 'validate'"))
    model.version = data_version(rows, names)
    model.save(spark, path)
    return model, rows, table


def split_metrics(model: mdl.SignalModel, rows: DataFrame) -> DataFrame:
    """Rows, accuracy and weighted F1 on the train and the test split."""
    scored = model.transform(rows).select("split", "label", "prediction").checkpoint()
    each = [mdl.evaluate(scored.filter(F.col("split") == s)).select(F.lit(s).alias("split"), "*") for s in ("train", "test")]
    return each[0].unionByName(each[1])


def prediction_report(spark: SparkSession, root: str, out_dir: str | None = None, settings: mdl.EnsembleSettings = mdl.FULL) -> DataFrame:
    """Each symbol's latest call by the full-feature model, with what a reader needs
    to judge it: indicators, price levels, trend, sentiment and the model's ten most
    important features.

    The model, its metrics and a history of predictions are kept in ``out_dir``
    (default: a new folder).  The history has one row per symbol, date and model
    version, so a rerun on the same tables adds nothing.
    """
    out_dir = out_dir or scratch_path(spark, "prediction-report")
    model, rows, table = fit_full(spark, root, f"{out_dir}/model", settings)
    sinks.write_json(split_metrics(model, rows).coalesce(1), f"{out_dir}/metrics")

    latest = table.withColumn("_newest", F.max("trade_date").over(Window.partitionBy("symbol"))).filter("trade_date = _newest")
    complete = latest.dropna(subset=model.features).select(*KEY, *model.features)
    calls = ["signal", "confidence", "prob_sell", "prob_hold", "prob_buy"]
    called = model.transform(complete).select(*KEY, *calls)

    month = trailing(series_window(), 20)
    full = F.count("*").over(month) == 20
    levels = {"support": F.when(full, F.min("low").over(month)), "resistance": F.when(full, F.max("high").over(month))}
    shown = indicators(spark, root).withColumns(levels)
    above = (F.col("close") > F.col("sma20")) & (F.col("close") > F.col("sma50"))
    shown = shown.withColumn("trend", F.when(above, "Bullish").otherwise("Bearish"))
    context = ["close", "rsi14", "macd", "sma20", "volatility20", "support", "resistance", "trend"]
    last = shown.groupBy("symbol").agg(F.max_by(F.struct("trade_date", *context), "trade_date").alias("_l")).select("symbol", "_l.*")

    importances = model.importances()
    top = sorted(importances, key=lambda f: (-importances[f], f))[:10]
    news = sentiment_plans.attach_sentiment(spark, root).select(*KEY, "sentiment")
    report = last.join(called, KEY, "left").join(news, KEY, "left").select(
        *KEY, *calls, *context, "sentiment", F.array(*[F.lit(f.removeprefix("f_")) for f in top]).alias("top_features")
    ).checkpoint()
    stamped = report.withColumn("model_version", F.lit(model.version))
    sinks.append_new(spark, stamped, f"{out_dir}/history", [*KEY, "model_version"])
    return report


def train_signal_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the model on training rows and report rows, accuracy and weighted F1
    on the train and test splits; the model is saved (to ``out_dir/model``
    when given) and the metrics are written next to it as JSON."""
    model, path, rows = fit(spark, root, path=f"{out_dir}/model" if out_dir else None)
    metrics = split_metrics(model, rows).checkpoint()
    sinks.write_json(metrics.coalesce(1), f"{out_dir or path}/metrics")
    return metrics


def retraining_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """A model for every quarter, trained on the past alone and measured on that
    quarter; the models are saved in ``out_dir`` (default: a new folder)."""
    rows = retraining.dated_rows(feature_plans.labelled_compact(spark, root))
    return retraining.retraining_history(rows, out_dir or scratch_path(spark, "quarterly-models"))


def latest_feature_rows(spark: SparkSession, root: str, features: list[str]) -> DataFrame:
    """Each symbol's last bar, when all model features are present on it."""
    feats = fe.compact_features(feature_plans.bars(spark, root)).select(*KEY, "close", *fe.COMPACT_FEATURES)
    last = feats.groupBy("symbol").agg(F.max_by(F.struct(*feats.columns), "trade_date").alias("_l")).select("_l.*")
    return fe.pooled_rows(last.withColumn("_any", F.lit(1)), "_any", features).drop("_any")


def score_signals(spark: SparkSession, root: str, out_dir: str | None = None, version: str | None = None) -> DataFrame:
    """Class, confidence and class probabilities of every symbol's latest bar.

    They are appended to a prediction history and exported as JSON, in
    ``out_dir`` or a new folder.  The history has one row per symbol, date and
    model version (by default that of the training data), so a rerun on the same
    tables adds nothing.
    """
    out_dir = out_dir or scratch_path(spark, "predictions")
    model, _, _ = fit(spark, root)
    full = model.transform(latest_feature_rows(spark, root, model.features))
    scored = full.select("symbol", "trade_date", "signal", "confidence", "prob_sell", "prob_hold", "prob_buy")
    stamped = full.select(
        *scored.columns, indicators_to_json(model.features).alias("inputs"),
        F.lit("classification").alias("prediction_type"), F.lit(version or model.version).alias("model_version"),
    )
    sinks.append_new(spark, stamped, f"{out_dir}/history", [*KEY, "model_version"], ["trade_date"])
    sinks.write_json(scored, f"{out_dir}/batch")
    return scored


def recent_predictions(spark: SparkSession, history_dir: str, symbol: str | None = None, limit: int = 10) -> DataFrame:
    """The newest ``limit`` predictions from a history written by ``score_signals``,
    for one symbol or overall (newest first)."""
    df = spark.read.parquet(f"{history_dir}/history")
    if symbol is not None:
        df = df.filter(F.col("symbol") == symbol)
    return df.orderBy(F.col("trade_date").desc(), F.col("symbol")).limit(limit)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    model, _, _ = fit(spark, root)
    imp = model.importances()
    df = spark.createDataFrame(sorted(imp.items()), "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int")
    return df.withColumn("rank", rank)


def background_rows(rows: DataFrame, features: list[str], size: int = 100) -> list[dict]:
    """At most ``size`` training rows, picked by a stable hash (a bounded sample)."""
    picked = rows.filter(F.col("split") == "train").orderBy(F.xxhash64("symbol", "trade_date"), "symbol", "trade_date").limit(size)
    return [r.asDict() for r in picked.select(*features).collect()]


def shapley_values(spark: SparkSession, root: str, background: int = 100) -> DataFrame:
    """Shapley values of the predicted class's probability, by permutation sampling."""
    model, _, rows = fit(spark, root)
    target = latest_feature_rows(spark, root, model.features)
    return attribute(model, target, background_rows(rows, model.features, background))


def attribute(model, target: DataFrame, background: list[dict]) -> DataFrame:
    """What each feature adds to the probability of the class predicted for ``target``.

    Each row starts as every background row in turn and takes over its own
    features one by one, in an order drawn by a hash; every second background row
    uses the order before it backwards.  A feature's contribution is the mean step
    that it makes.  The steps of a walk add up to its whole way, so base and
    contributions add up to the predicted probability.  The work is rows x
    background x (features + 1).
    """
    feats = model.features
    cls = F.when(F.col("prediction") == 0, "prob_sell").when(F.col("prediction") == 1, "prob_hold").otherwise("prob_buy")
    own = model.transform(target).select("symbol", cls.alias("_cls"), *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(feats)])
    others = F.array(*[F.struct(*[F.lit(float(r[f])).alias(f"_z{i}") for i, f in enumerate(feats)]) for r in background])
    walks = own.select("*", F.posexplode(others).alias("_walk", "_z")).select("*", "_z.*").drop("_z")
    back = F.when(F.col("_walk") % 2 == 1, -1).otherwise(1)
    keys = [F.shiftright(F.xxhash64("symbol", F.floor(F.col("_walk") / 2), F.lit(i)), 1) * back for i in range(len(feats))]
    walks = walks.withColumns({f"_k{i}": k for i, k in enumerate(keys)})
    places = [sum(((F.col(f"_k{j}") < F.col(f"_k{i}")).cast("int") for j in range(len(feats)) if j != i), F.lit(0)) for i in range(len(feats))]
    steps = walks.select("*", F.array(*places).alias("_places"), F.explode(F.sequence(F.lit(0), F.lit(len(feats)))).alias("_step"))
    taken = [F.when(F.col("_places")[i] < F.col("_step"), F.col(f"_x{i}")).otherwise(F.col(f"_z{i}")).alias(f) for i, f in enumerate(feats)]
    # Few rows become many: deal them out before the model scores them.
    dealt = steps.select("symbol", "_cls", "_places", "_step", *taken).repartition(spark_partitions(target.sparkSession), "symbol", "_places", "_step")
    chance = F.when(F.col("_cls") == "prob_sell", F.col("prob_sell")).when(F.col("_cls") == "prob_hold", F.col("prob_hold")).otherwise(F.col("prob_buy"))
    scored = model.transform(dealt).select("symbol", "_places", "_step", chance.alias("_p"))
    made = [F.when(F.col("_places")[i] == F.col("_step") - 1, F.col("_p")).when(F.col("_places")[i] == F.col("_step"), -F.col("_p")).otherwise(0.0) for i in range(len(feats))]
    sums = scored.groupBy("symbol").agg(
        F.avg(F.when(F.col("_step") == 0, F.col("_p"))).alias("base"), *[(F.sum(m) / len(background)).alias(f"_c{i}") for i, m in enumerate(made)]
    )
    each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_x{i}").alias("value"), F.col(f"_c{i}").alias("contribution")) for i, f in enumerate(feats)])
    return sums.join(own, "symbol").select("symbol", F.inline(each), "base")


def spark_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def attribution_summary(spark: SparkSession, root: str, top: int = 15) -> DataFrame:
    """Global mean |contribution| per feature, and each symbol's top features
    with the running total from the base value."""
    sv = shapley_values(spark, root).checkpoint()
    glob = sv.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("contribution"))
    grank = F.row_number().over(Window.orderBy(F.col("contribution").desc(), F.col("feature"))).cast("int")
    g = glob.select(
        F.lit("global").alias("scope"), F.lit(None).cast("string").alias("symbol"), "feature", grank.alias("rank"),
        "contribution", F.lit(None).cast("double").alias("running_total"), F.lit(None).cast("string").alias("side"),
    )
    w = Window.partitionBy("symbol").orderBy(F.abs("contribution").desc(), F.col("feature"))
    ranked = sv.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    running = F.col("base") + F.sum("contribution").over(w.rowsBetween(Window.unboundedPreceding, 0))
    r = ranked.select(
        F.lit("row").alias("scope"), "symbol", "feature", "rank", "contribution", running.alias("running_total"),
        F.when(F.col("contribution") > 0, "support").otherwise("oppose").alias("side"),
    )
    return g.unionByName(r)


def explain_attributions(spark: SparkSession, root: str) -> DataFrame:
    """One sentence per symbol: the top feature, then features 2 to 4 split into
    those supporting and those opposing the call."""
    rows = attribution_summary(spark, root).filter(F.col("scope") == "row")
    per = rows.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("rank", "feature", "contribution"))).alias("_r"))
    top = F.col("_r")[0]
    rest = F.slice("_r", 2, 3)
    sup = F.array_join(F.transform(F.filter(rest, lambda x: x["contribution"] > 0), lambda x: x["feature"]), ", ")
    opp = F.array_join(F.transform(F.filter(rest, lambda x: x["contribution"] <= 0), lambda x: x["feature"]), ", ")
    direction = F.when(top["contribution"] > 0, "raises").otherwise("lowers")
    sentence = F.concat(
        F.lit("The strongest factor is "), top["feature"], F.lit(", which "), direction,
        F.format_string(" the predicted probability by %.4f", F.abs(top["contribution"])),
        F.when(F.length(sup) > 0, F.concat(F.lit("; supported by "), sup)).otherwise(F.lit("")),
        F.when(F.length(opp) > 0, F.concat(F.lit("; opposed by "), opp)).otherwise(F.lit("")),
        F.lit("."),
    )
    return per.select("symbol", top["feature"].alias("top_feature"), sup.alias("supporting"), opp.alias("opposing"), sentence.alias("explanation"))


def price_regressor(spark: SparkSession, root: str, out_dir: str | None = None, trees: int = 100, depth: int = 8) -> DataFrame:
    """Forest regression of the close five bars ahead from the compact features.

    The forest learns the ratio of that close to today's close (prices differ
    by orders of magnitude between symbols); the prediction is scaled back to
    a price.  Metrics over test rows (MSE, MAE, RMSE, R2) go to ``out_dir``
    (default: a new folder).
    """
    rows = feature_plans.labelled_compact(spark, root)
    rows = fe.pooled_rows(rows, "price_target").withColumn("_y", F.col("price_target") / F.col("close"))
    rows = fe.time_split(rows).checkpoint()
    assembler = VectorAssembler(inputCols=fe.COMPACT_FEATURES, outputCol="features")
    train = assembler.transform(rows.filter(F.col("split") == "train"))
    forest = RandomForestRegressor(numTrees=trees, maxDepth=depth, labelCol="_y", seed=42).fit(train)
    test = forest.transform(assembler.transform(rows.filter(F.col("split") == "test")))
    pred = test.withColumn("predicted_price", F.col("prediction") * F.col("close"))
    change = F.col("predicted_price") / F.col("close") - 1
    out = pred.select(
        *KEY, "predicted_price",
        F.when(change > 0.02, "BUY").when(change < -0.02, "SELL").otherwise("HOLD").alias("signal"),
        F.lit(0.5).alias("confidence"),
        "price_target",
    )
    err = F.col("predicted_price") - F.col("price_target")
    metrics = out.agg(
        F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (1 - F.sum(err * err) / (F.count(F.lit(1)) * F.var_pop("price_target"))).alias("r2"),
    )
    sinks.write_json(metrics.coalesce(1), f"{out_dir or scratch_path(spark, 'price-regressor')}/metrics")
    return out.drop("price_target")


FOREST_GRID = {"trees": [200, 300, 400], "depth": [10, 12, 15], "min_split": [5, 10, 15]}
# Every tree has its own copy of the rows while it grows, so a forest is grown and saved in parts of at most so many nodes.
NODES_A_FIT = 20_000_000


def grow_forest(spark: SparkSession, train: DataFrame, trees: int, depth: int, least: int = 2, seed: int = 42) -> DataFrame:
    """Fit a forest on ``train`` (features, label) that splits no node of less than
    ``least`` rows; returns its nodes, which stay in files."""
    most = min(2 ** (depth + 1), 2 * train.count())  # nodes of one tree
    together = max(1, NODES_A_FIT // max(1, most))
    path = scratch_path(spark, "forest")
    for first in range(0, trees, together):
        grow_trees(train, range(first, min(first + together, trees)), depth, least, seed).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def time_folds(rows: DataFrame, folds: int = 3) -> DataFrame:
    """Tag rows with a date block 0..folds by equal shares of the distinct dates;
    fold i trains on blocks <= i and tests on block i + 1."""
    dates = rows.select("trade_date").distinct()
    n = dates.count()
    ranked = dates.withColumn("_k", F.row_number().over(Window.orderBy("trade_date")) - 1)
    block = F.least(F.floor(F.col("_k") * (folds + 1) / F.lit(n)), F.lit(folds)).cast("int")
    return rows.join(F.broadcast(ranked.select("trade_date", block.alias("block"))), "trade_date")


def walk_forward_search(spark: SparkSession, root: str, folds: int = 3) -> DataFrame:
    """Mean accuracy of each forest setting over expanding time folds.

    Each fold grows the largest forest of the grid once; the other settings are
    that forest with fewer trees or with nodes that stop earlier.
    """
    rows = model_rows(spark, root).filter(F.col("split") == "train")
    assembler = VectorAssembler(inputCols=fe.COMPACT_FEATURES, outputCol="features")
    tagged = assembler.transform(time_folds(rows, folds)).select("features", "label", "block").checkpoint()
    counts, depths, splits = FOREST_GRID["trees"], FOREST_GRID["depth"], FOREST_GRID["min_split"]
    found = None
    for i in range(folds):
        nodes = grow_forest(spark, tagged.filter(F.col("block") <= i), max(counts), max(depths), min(splits))
        hits = grid_hits(tagged.filter(F.col("block") == i + 1), nodes, counts, depths, splits).checkpoint()
        found = hits if found is None else found.union(hits)
    accuracy = F.avg(F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("n")), F.lit(0.0)))
    means = found.groupBy(*[F.col(c).cast("int").alias(c) for c in ("trees", "depth", "min_split")]).agg(accuracy.alias("mean_accuracy"))
    rank = F.row_number().over(Window.orderBy(F.col("mean_accuracy").desc(), "trees", "depth", "min_split")).cast("int")
    return means.withColumn("rank", rank)


def oversample(spark: SparkSession, root: str) -> DataFrame:
    """Training rows, standard-scaled with parameters fitted on them, plus
    synthetic minority rows so every class is as large as the largest."""
    train = model_rows(spark, root).filter(F.col("split") == "train")
    params = fe.scale_parameters(train).collect()
    stats = {r["feature"]: (r["mean"], r["std"]) for r in params}
    scaled = F.array(*[((F.col(c) - stats[c][0]) / F.lit(stats[c][1] or 1.0)) for c in fe.COMPACT_FEATURES])
    rows = train.select(*KEY, "label", scaled.alias("features"))
    return smote(rows, "label", KEY)
