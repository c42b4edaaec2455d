"""Sampled Shapley values against the exact ones of a small formula."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilens.plans import models


class Formula:
    """Stands in for a fitted model: the chance of a buy depends on two of three features."""

    features = ["a", "b", "c"]

    @staticmethod
    def buy(a, b):
        return 0.5 + 0.2 * a + 0.2 * a * b

    def transform(self, df):
        buy = self.buy(F.col("a"), F.col("b"))
        return df.withColumns({"prob_buy": buy, "prob_hold": 1 - buy, "prob_sell": F.lit(0.0), "prediction": F.lit(2)})


def test_sampled_values_are_close_to_the_exact_ones(spark):
    rng = np.random.default_rng(1)
    background = [dict(zip("abc", row, strict=True)) for row in rng.uniform(-0.5, 0.5, (100, 3))]
    rows = [("X", 1.0, 1.0, 5.0), ("Y", 0.5, -1.0, 0.0)]
    got = {(r["symbol"], r["feature"]): r for r in models.attribute(Formula(), spark.createDataFrame(rows, "symbol string, a double, b double, c double"), background).collect()}
    for symbol, *own in rows:
        exact = dict.fromkeys("abc", 0.0)
        for other in background:
            for order in permutations("abc"):
                now = dict(other)
                for f in order:
                    before = Formula.buy(now["a"], now["b"])
                    now[f] = own["abc".index(f)]
                    exact[f] += (Formula.buy(now["a"], now["b"]) - before) / 600
        assert all(abs(got[symbol, f]["contribution"] - exact[f]) < 0.02 for f in "abc")
        assert got[symbol, "c"]["contribution"] == pytest.approx(0)
        total = got[symbol, "a"]["base"] + sum(got[symbol, f]["contribution"] for f in "abc")
        assert total == pytest.approx(Formula.buy(own[0], own[1]))
