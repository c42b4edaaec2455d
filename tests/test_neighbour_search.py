"""The neighbour search starts from the rows' own density and stays exact."""

import numpy as np
import pytest

from equilens.operators.oversample import nearest_neighbours, usual_reach


def test_search_begins_at_the_usual_distance(spark):
    x = np.random.default_rng(5).normal(size=(40, 3)) / 100  # far denser than a fixed start would suit
    rows = spark.createDataFrame([(i, 0, r.tolist()) for i, r in enumerate(x)], "_id long, label int, _f array<double>").coalesce(2)
    apart = np.sort(np.linalg.norm(x[:, None] - x[None], axis=2), axis=1)
    assert usual_reach(rows, rows, "label", 3, k=5) == pytest.approx(np.percentile(apart[:, 5], 75))
    found = {r["_id"]: np.array(r["_nn_f"]) for r in nearest_neighbours(rows, rows, "label").collect()}
    assert len(found) == 40
    assert all(np.allclose(np.linalg.norm(found[i] - x[i], axis=1), apart[i, 1:6]) for i in found)
