"""Exact quantiles equal numpy's linear interpolation however many partitions the values take."""

import numpy as np
import pandas as pd
import pytest

from flowcast.operators.quantiles import exact_quantiles

QS = [0.0, 0.25, 0.5, 0.75, 0.98, 1.0]


@pytest.mark.parametrize("n, partitions", [(1, 8), (2, 8), (9, 3), (5000, 1), (5000, 16), (20000, 7)])
def test_matches_numpy(spark, n, partitions):
    rng = np.random.default_rng(n)
    values = np.round(rng.exponential(50, n)) if n > 9 else rng.normal(size=n)
    pdf = pd.DataFrame({"g": ["a"] * n + ["b"] * 3, "v": np.concatenate([values, [1.0, 2.0, 2.0]])})
    got = exact_quantiles(spark.createDataFrame(pdf), "g", "v", QS, partitions=partitions).toPandas()
    for g, vals in (("a", values), ("b", np.array([1.0, 2.0, 2.0]))):
        part = got[got.g == g].sort_values("q")
        assert np.allclose(part.v.to_numpy(), [np.quantile(vals, q) for q in QS])


def test_nulls_are_ignored(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0)], "g string, v double")
    got = exact_quantiles(df, "g", "v", [0.5]).first()
    assert got["v"] == 2.0
