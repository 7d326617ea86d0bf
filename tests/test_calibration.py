"""Corrected risk percentages against the best non-decreasing steps, found by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.plans.calibration import calibrated, calibration_report, fit_calibration


def test_correction_pools_what_falls(spark):
    # Burned out: 0 of 2 at 0.1; 1 of 1 at 0.3, above 0 of 3 at 0.5, so both become 1 of 4; 2 of 2 at 0.9.
    rows = [(0.1, 0)] * 2 + [(0.3, 1)] + [(0.5, 0)] * 3 + [(0.9, 1)] * 2
    scored = spark.createDataFrame(rows, "probability double, burnout_target int")
    model = fit_calibration(scored)
    got = {r["probability"]: r["calibrated"] for r in calibrated(scored, model).collect()}
    assert got == pytest.approx({0.1: 0, 0.3: 0.25, 0.5: 0.25, 0.9: 1})
    assert calibrated(scored, model).agg(F.avg("calibrated") - F.avg("burnout_target")).first()[0] == pytest.approx(0)
    others = calibrated(spark.createDataFrame([(0.0,), (0.7,), (1.0,)], "probability double"), model).orderBy("probability")
    low, between, high = (r["calibrated"] for r in others.collect())
    assert low == 0 and 0.25 <= between <= 1 and high == 1
    edge = calibrated(scored.unionByName(spark.createDataFrame([(1.0, 1)], scored.schema)), model)
    report = {r["band"]: (r["n_rows"], r["burned_share"]) for r in calibration_report(edge).collect()}
    assert report == {1: (2, 0), 3: (1, 1), 5: (3, 0), 9: (3, 1)}
