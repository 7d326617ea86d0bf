"""Medians of several columns at once."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskframe.operators.quantiles import column_medians


def test_column_medians_match_numpy(spark):
    rng = random.Random(4)
    rows = [(rng.choice([0, 1, 1, None]), rng.gauss(0, 1e6), float(rng.randrange(3)), None) for _ in range(3001)]
    rows += [(7, float("inf"), float("nan"), None), (7, None, -8.9e307, None), (0, -5.0, 1.7e308, None)]
    df = spark.createDataFrame(rows, "g int, a double, b double, empty double").repartition(3)
    got = column_medians(df, ["a", "b", "empty"], "g", buckets=8)
    want = {}
    for k, c in ((1, "a"), (2, "b")):
        for g in (None, 0, 1, 7):
            values = [r[k] for r in rows if g in (None, r[0]) and r[k] is not None and np.isfinite(r[k])]
            if values:
                want[c, g] = (pytest.approx(float(np.median(values))), len(values))
    assert got == want
    assert column_medians(df, ["b"]) == {("b", None): want["b", None]}
