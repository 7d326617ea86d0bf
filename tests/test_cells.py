"""Weighted cells hold every training row, and a tree cannot tell a row from its cell."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskframe.operators.cells import N_ROWS, weighted_cells
from riskframe.plans.training import fit_gbt, probability_col


def _rows(spark, n: int):
    rnd = np.random.default_rng(5)
    level = rnd.integers(0, 5, n)
    wide = rnd.normal(size=n)
    label = ((level + wide) > 2).astype(int)
    return spark.createDataFrame([(int(y), [float(a), float(b)]) for y, a, b in zip(label, level, wide)],
                                 "burnout_target int, features array<double>")


def test_cells_count_every_row(spark):
    rows = _rows(spark, 30_000)
    cells = weighted_cells(rows, "burnout_target", 2, 16).persist()
    want = {r[0]: r[1] for r in rows.groupBy("burnout_target").count().collect()}
    assert {r[0]: r[1] for r in cells.groupBy("burnout_target").agg(F.sum(N_ROWS)).collect()} == want
    assert cells.select("features").distinct().count() <= 5 * 16
    assert cells.agg(F.max(N_ROWS)).first()[0] == 1  # groups stay small beside so few rows


def test_model_of_cells_scores_rows_as_trained(spark):
    rows = _rows(spark, 30_000)
    model = fit_gbt(weighted_cells(rows, "burnout_target", 2, 16), dict(maxIter=5, maxDepth=3, seed=1))
    scored = probability_col(model.transform(rows.withColumn("features", array_to_vector("features"))))
    right = scored.where((F.col("probability") > 0.5).cast("int") == F.col("burnout_target")).count()
    assert right > 0.95 * 30_000
