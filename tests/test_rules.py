"""Scoring rules, correlation rankings and reports on rows worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions import losses, scoring
from riskframe.operators import impute, metrics
from riskframe.operators.trend import company_burnout_trend
from riskframe.sources.registry import FEATURES

COLUMNS = ["a", "b", "c", "burnout_target"]
CORR = {("a", "b"): 0.9, ("a", "c"): -0.85, ("b", "c"): 0.8,
        ("a", "burnout_target"): 0.5, ("b", "burnout_target"): -0.1, ("c", "burnout_target"): -0.4}


@pytest.fixture(scope="module")
def matrix(spark):
    rows = [(i, j, x, y, 1.0 if i == j else CORR.get((x, y), CORR.get((y, x))))
            for i, x in enumerate(COLUMNS) for j, y in enumerate(COLUMNS)]
    return spark.createDataFrame(rows, "i int, j int, feature_i string, feature_j string, corr double")


def test_tiers_and_breakdown(spark):
    rows = spark.createDataFrame([(1, 0.41), (0, 0.71), (0, 0.7), (0, 0.4)], "y int, p double")
    assert [r[0] for r in rows.select(scoring.risk_tier(F.col("y"), F.col("p"))).collect()] == [
        "HIGH", "MODERATE", "LOW", "VERY LOW"]
    parts = [tuple(r) for r in rows.select(*scoring.risk_breakdown(F.col("p"))).collect()]
    assert parts[1] == (0.71, pytest.approx(0.29), 71.0, True, False)
    assert parts[2][3:] == (False, False)


def test_advice_and_factors(spark):
    answers = dict(zip(FEATURES, [0.0] * len(FEATURES), strict=True)) | {
        "stress_level": 7.0, "workload": 5.0, "sleep_quality": 5.0, "support": 4.0, "screen_time": 7.0, "social_media": 3.0}
    row = spark.createDataFrame([tuple(answers.values())], ", ".join(f"{f} double" for f in answers))
    factors, high, low = row.select(scoring.factor_flags(), scoring.advice_codes(F.lit(True)), scoring.advice_codes(F.lit(False))).first()
    assert factors == ["stress_high", "support_limited"]
    assert low == ["stress_1", "stress_2", "support_1", "support_2", "exercise", "nutrition", "goals"]
    assert high == [*low[:4], "urgent_1", "urgent_2", *low[4:]]


def test_focal_terms_at_a_score_of_zero(spark):
    rows = spark.createDataFrame([(0.0, 1), (0.0, 0)], "x double, y int")
    got = rows.select(*losses.focal_terms(F.col("x"), F.col("y"))).collect()
    # q = 1/2 and gamma = 2, so that gamma * q = 1
    assert got[0][0] == pytest.approx(-0.25 * 0.5 * 0.5 * (math.log(0.5) - 0.5))
    assert got[1][0] == pytest.approx(-0.75 * 0.5 * 0.5 * (math.log(0.5) + 0.5))


def test_class_report_values(spark):
    rows = spark.createDataFrame([(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4, "y int, prediction int")
    report = {r["label"]: r for r in metrics.class_report(rows).collect()}
    assert (report["1"]["precision"], report["1"]["recall"]) == (pytest.approx(3 / 5), pytest.approx(3 / 4))
    assert (report["0"]["precision"], report["0"]["recall"]) == (pytest.approx(4 / 5), pytest.approx(4 / 6))
    assert report["macro avg"]["recall"] == pytest.approx((3 / 4 + 4 / 6) / 2)
    assert report["weighted avg"]["precision"] == pytest.approx(0.4 * 3 / 5 + 0.6 * 4 / 5)


def test_fill_falls_back_where_a_class_has_no_value(spark):
    names = ["dataset_source", "source_row_id", *FEATURES, "burnout_target"]
    def row(k, first, target):
        return ("s", k, first, *[1.0] * (len(FEATURES) - 1), target)
    rows = [row(1, 4.0, 1), *[row(k, None, 1) for k in (2, 3)], *[row(k, None, 0) for k in (4, 5)]]
    kinds = ["string", "long", *["double"] * len(FEATURES), "int"]
    unified = spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))
    report = impute.fallback_report(unified, impute.fit_imputer(unified))
    assert sorted(map(tuple, report.collect())) == [(FEATURES[0], 0, 2, 4.0, True), (FEATURES[0], 1, 2, 4.0, False)]


def test_month_before_must_be_the_calendar_month(spark):
    rows = [(1, 7, 0.9, "2024-01-31 23:00:00"), (1, 7, 0.9, "2024-01-31 23:00:00"), (2, 7, None, "2024-02-01 00:00:00"),
            (3, 7, 0.5, "2024-04-02 00:00:00")]
    survey = spark.createDataFrame(rows, "response_id long, company_id long, burn_rate double, at string").withColumn(
        "submitted_at", F.col("at").cast("timestamp"))
    got = [tuple(r)[2:] for r in company_burnout_trend(survey).orderBy("month").collect()]
    assert got == [(1, 1, 100.0, None), (1, 0, 0.0, 100.0), (1, 0, 0.0, None)]
