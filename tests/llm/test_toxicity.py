"""The factorization machine: its sums, what it learns, and odd rows."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilens.llm import toxicity


def test_margins_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    machine = toxicity.FactorizationMachine(rng.normal(size=50), rng.normal(size=(50, 3)))
    texts = [np.unique([0, *rng.integers(0, 50, n)]) for n in (1, 7, 30)]
    sizes = np.array([len(t) for t in texts])
    got = machine.margins(np.concatenate(texts), np.cumsum(sizes) - sizes)
    want = [machine.weights[t].sum() + sum(machine.factors[a] @ machine.factors[b] for a, b in combinations(t, 2)) for t in texts]
    assert np.allclose(got, want)


def test_pairs_of_harmless_terms_are_learned():
    # Terms 1 and 2 each stand in as many toxic texts as clean ones; only their company tells.
    texts = [np.array(t) for t in ([0, 1, 2], [0, 1, 3], [0, 2, 4], [0, 3, 4])] * 60
    toxic = np.array([1.0, 0.0, 0.0, 1.0] * 60)
    machine = toxicity.learn(texts, toxic)
    sizes = np.full(4, 3)
    scores = toxicity.logistic(machine.margins(np.concatenate(texts[:4]), np.cumsum(sizes) - sizes))
    assert ((scores > 0.5) == (toxic[:4] > 0)).all()


def test_held_out_texts_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(folder + "/labels.parquet")
    scored = toxicity.scored_documents(spark, folder).join(labels, "doc_id").filter("held_out")
    found = {r["toxic"]: r["share"] for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.8
    assert found[0] < 0.02


@pytest.mark.parametrize("classes", [(), (0,), (0, 1)])
def test_odd_rows(spark, classes):
    # Made-up rows: null, empty, repeated and very long texts; columns that clash with the model's.
    rows = [(i, t, "x", -1) for i, t in enumerate([None, "", "...", "you fool", "you fool", "fine words " * 50_000])]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, score string, terms int")
    labels = spark.createDataFrame([(i, c) for i in range(6) for c in classes if i % 2 == c], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == 7
    assert all(0 <= r["score"] <= 1 for r in got)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
