"""Laws of the fitted model, its attributions and the oversampler."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from equilens.plans import features as fplans
from equilens.plans import models as mplans


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return mplans.fit(spark, data_dir)


def test_no_test_row_precedes_training_rows(fitted):
    _, _, rows = fitted
    per = rows.groupBy("symbol").agg(
        F.max(F.when(F.col("split") == "train", F.col("trade_date"))).alias("last_train"),
        F.min(F.when(F.col("split") == "test", F.col("trade_date"))).alias("first_test"),
    )
    assert per.filter(F.col("first_test") <= F.col("last_train")).count() == 0


def test_boosted_members_have_all_their_rounds(fitted):
    model, _, _ = fitted
    assert [(m.getNumTrees, m.getMaxDepth()) for m in model.boost] == [(200, 8)] * 3
    assert len(model.stumps) == 100


def test_importances_sum_to_one(spark, data_dir):
    imp = mplans.feature_importance(spark, data_dir).toPandas()
    assert imp["importance"].sum() == pytest.approx(1.0, abs=1e-9)
    assert list(imp["rank"]) == sorted(imp["rank"])


def test_shapley_values_add_up(spark, data_dir):
    sv = mplans.shapley_values(spark, data_dir).toPandas()
    scored = mplans.score_signals(spark, data_dir).toPandas().set_index("symbol")
    for symbol, grp in sv.groupby("symbol"):
        total = grp["base"].iloc[0] + grp["contribution"].sum()
        assert total == pytest.approx(scored.loc[symbol, "confidence"], abs=0.02)


def test_training_metrics_cover_both_splits(spark, data_dir):
    m = {r["split"]: r for r in mplans.train_signal_model(spark, data_dir).collect()}
    assert set(m) == {"train", "test"} and m["train"]["rows"] > m["test"]["rows"] > 0


def test_oversample_levels_classes_on_neighbour_segments(spark, data_dir):
    out = mplans.oversample(spark, data_dir).toPandas()
    counts = out.groupby("label").size()
    assert counts.nunique() == 1
    real = out[~out["synthetic"]]
    train = mplans.model_rows(spark, data_dir).filter(F.col("split") == "train").count()
    assert len(real) == train
    # a synthetic row carries its seed's key; it lies on the segment from the
    # seed to one of the seed's five nearest same-class neighbours
    for label, grp in out[out["synthetic"]].groupby("label"):
        pr = real[real["label"] == label].reset_index(drop=True)
        pool = np.stack(pr["features"].to_numpy())
        where = {(r.symbol, r.trade_date): i for i, r in enumerate(pr.itertuples())}
        for r in grp.head(300).itertuples():
            i = where[(r.symbol, r.trade_date)]
            a, x = pool[i], np.asarray(r.features)
            order = [j for j in np.argsort(np.linalg.norm(pool - a, axis=1), kind="stable") if j != i][:5]
            ok = False
            for j in order:
                seg = pool[j] - a
                t = np.dot(x - a, seg) / max(np.dot(seg, seg), 1e-18)
                ok = ok or (-1e-9 <= t <= 1 + 1e-9 and np.linalg.norm(a + t * seg - x) < 1e-6)
            assert ok


def test_rule_signal_scorecard(spark, data_dir):
    cm = fplans.classification_metrics(spark, data_dir).toPandas().set_index("class")
    assert list(cm.index) == ["0", "1", "2", "weighted"]
    assert cm.loc["weighted", "support"] == cm.loc[["0", "1", "2"], "support"].sum()
    sweep = fplans.confidence_sweep(spark, data_dir).toPandas()
    assert (sweep["count"] > 0).all() and sweep["coverage"].is_monotonic_decreasing
