"""Feature statistics against NumPy over the same pooled rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilens.operators import features as fe
from equilens.plans import features as fp


@pytest.fixture(scope="module")
def pooled(spark, data_dir):
    return fp.pooled(spark, data_dir).toPandas()


def test_anova_f(spark, data_dir, pooled):
    got = {r["feature"]: r for r in fp.select_k_best(spark, data_dir, k=3).collect()}
    for c in fe.COMPACT_FEATURES:
        groups = [pooled.loc[pooled.fixed_label == k, c].to_numpy() for k in (0, 1, 2)]
        x = np.concatenate(groups)
        ssb = sum(len(g) * (g.mean() - x.mean()) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        assert got[c]["f_score"] == pytest.approx((ssb / 2) / (ssw / (len(x) - 3)), rel=1e-9)
    assert sum(r["kept"] for r in got.values()) == 3


def test_variance_and_correlation_filters(spark, data_dir, pooled):
    var = {r["feature"]: r for r in fp.variance_filter(spark, data_dir).collect()}
    for c in fe.COMPACT_FEATURES:
        v = pooled[c].to_numpy().var(ddof=1)
        assert var[c]["variance"] == pytest.approx(v, rel=1e-9) and var[c]["kept"] == (v >= 0.01)
    cor = {r["feature"]: r for r in fp.correlation_filter(spark, data_dir).collect()}
    m = np.corrcoef(pooled[fe.COMPACT_FEATURES].to_numpy().T)
    for i, c in enumerate(fe.COMPACT_FEATURES):
        if i == 0:
            assert cor[c]["max_abs_r"] is None and cor[c]["kept"]
        else:
            want = np.abs(m[i, :i]).max()
            assert cor[c]["max_abs_r"] == pytest.approx(want, rel=1e-9) and cor[c]["kept"] == (want <= 0.95)


def test_scale_parameters_fit_training_rows(spark, data_dir):
    train = fe.time_split(fp.pooled(spark, data_dir)).filter(F.col("split") == "train").toPandas()
    got = {r["feature"]: r for r in fp.scale_features(spark, data_dir).collect()}
    for c in fe.COMPACT_FEATURES:
        x = train[c].to_numpy()
        q25, q50, q75 = np.percentile(x, [25, 50, 75])
        assert got[c]["mean"] == pytest.approx(x.mean(), rel=1e-9)
        assert got[c]["std"] == pytest.approx(x.std(), rel=1e-9)
        assert got[c]["median"] == pytest.approx(q50, rel=1e-9)
        assert got[c]["iqr"] == pytest.approx(q75 - q25, rel=1e-9)


def test_mutual_information_is_bounded(spark, data_dir):
    mi = fp.feature_mutual_information(spark, data_dir).toPandas()
    assert ((mi["mutual_information"] >= -1e-12) & (mi["mutual_information"] <= np.log(3))).all()
