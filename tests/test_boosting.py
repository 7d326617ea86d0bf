"""The boosting loop, models cut after a round, and scores after every round."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from riskframe.plans import training, training_jobs
from riskframe.plans.boosting import boost, focal_loss, own_class_probability, weighted_loss
from riskframe.plans.training import TrainingRun, fit_gbt
from tests.conftest import sf_dir

PARAMS = dict(maxIter=12, stepSize=0.3, maxDepth=3, seed=5)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label follows two of three features, with noise that only overfitting can learn."""
    x = [F.round(F.rand(k) * 10, 2) for k in range(3)]
    frame = spark.range(3000).select(F.array(*x).alias("x"), F.rand(9).alias("noise"), (F.rand(8) < 0.3).alias("held_out"))
    label = (F.col("x")[0] + F.col("x")[1] > 13) != (F.col("noise") < 0.15)
    frame = frame.select(array_to_vector("x").alias("features"), label.cast("int").alias("burnout_target"), "held_out")
    return frame.repartition(2).persist()


@pytest.mark.parametrize("loss", [weighted_loss(), focal_loss()])
def test_slope_and_curvature_are_derivatives(spark, loss):
    def at(margin):
        r = own_class_probability(margin, F.lit(1))
        return loss.value(r), loss.slope(r), loss.curvature(r)
    z, d = F.col("id") / 4 - 4, 1e-4
    got = spark.range(33).select(
        (at(z + d)[0] - at(z - d)[0]) / (2 * d), at(z)[1], (at(z + d)[1] - at(z - d)[1]) / (2 * d), at(z)[2]).collect()
    for slope, want_slope, curve, want_curve in got:
        assert slope == pytest.approx(want_slope, abs=1e-6) and curve == pytest.approx(want_curve, abs=1e-6)


@pytest.mark.parametrize("loss", [weighted_loss(), focal_loss()])
def test_loss_falls_and_the_model_has_it(rows, loss):
    found = boost(rows, loss, PARAMS)
    assert found.rounds_run == 12 == len(found.model.trees) and found.losses[-1] < found.losses[0]
    p = vector_to_array("probability")[1]
    scored = found.model.transform(rows.where("NOT held_out")).select("burnout_target", p.alias("p"))
    r = F.when(F.col("burnout_target") == 1, F.col("p")).otherwise(1 - F.col("p"))
    mean = scored.agg(F.avg(loss.weight(F.col("burnout_target")) * loss.value(r))).first()[0]
    assert mean == pytest.approx(found.losses[-1], rel=1e-9)


def test_stops_after_the_best_round_and_goes_on(rows):
    found = boost(rows, weighted_loss(1.0), dict(PARAMS, maxIter=80, maxDepth=7, stepSize=0.5), patience=3)
    best = min(range(found.rounds_run), key=lambda k: found.held_out[k])
    assert found.rounds_run < 80 and found.best == best == found.rounds_run - 4
    assert len(found.model.trees) == best + 1
    more = boost(rows, weighted_loss(1.0), dict(PARAMS, maxIter=2), start=found.model)
    assert len(more.model.trees) == best + 3 and more.losses[-1] < found.losses[best]


def test_a_round_takes_one_job(spark, rows):
    context, params = spark.sparkContext, dict(PARAMS, maxIter=40, maxDepth=6)
    context.setJobGroup("one fit", "")
    try:
        model = fit_gbt(rows, params)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(context.statusTracker().getJobIdsForGroup("one fit"))
    assert len(model.trees) == 40 and max(t.depth for t in model.trees) == 6
    assert jobs < 40 + 6 + 30  # and some to prepare the rows and to save the model


def test_trees_are_those_of_plain_boosting_at_first(spark):
    """Made-up rows with one best comparison: the first tree must find it and its exact leaf values."""
    frame = spark.range(100).select(array_to_vector(F.array(F.col("id").cast("double"), F.lit(1.0))).alias("features"),
                                    (F.col("id") >= 60).cast("int").alias("burnout_target"), F.lit(False).alias("held_out"))
    found = boost(frame, weighted_loss(1.0), dict(maxIter=2, stepSize=0.5, maxDepth=1, maxBins=200))
    root = found.model.trees[0]._call_java("rootNode")
    assert (root.split().featureIndex(), root.split().threshold()) == (0, 59.5)
    # At even odds, a Newton step is the gradient 1/2 over the curvature 1/4.
    assert (root.leftChild().prediction(), root.rightChild().prediction()) == pytest.approx((-2, 2))
    assert found.losses == pytest.approx([math.log(1 + math.exp(-1)), found.losses[1]]) and found.losses[1] < found.losses[0]


def test_jobs(spark):
    root = sf_dir("sf0.001")
    with pytest.MonkeyPatch.context() as patch:
        for k, (name, params) in enumerate(training.PROFILES.items()):
            patch.setitem(training.PROFILES, name, dict(params, maxIter=3 + k, maxDepth=3))
        stopped = training_jobs.early_stopped_training_job(spark, root, patience=2).first()
        assert stopped["rounds_run"] <= 3 and stopped["auc"] > 0.5
        weighted, focal = training_jobs.train_imbalance_losses_job(spark, root).collect()
        assert weighted["loss_last"] < weighted["loss_first"] and focal["loss_last"] < focal["loss_first"]
        assert weighted["n_rows"] == focal["n_rows"] == stopped["n_rows"]
        curve = {r["iter"]: r["logloss"] for r in training_jobs.ensemble_logloss_curve_job(spark, root).collect()}
        run = TrainingRun(spark, root)
        scored = training_jobs.saved_ensemble(run).score(run.part("validation"))
        own = F.when(F.col("burnout_target") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
        assert sorted(curve) == list(range(6))
        assert curve[5] == pytest.approx(scored.agg(F.avg(-F.log(own))).first()[0], rel=1e-9) and math.isfinite(curve[0])
