"""Training, saving and comparing models, with short fits on small tables."""

from __future__ import annotations

import pytest
from riskframe.plans import training, training_jobs
from riskframe.plans.training import LeakFreeRun, ModelMissingError, SavedEnsemble, TrainingRun
from tests.conftest import sf_dir


@pytest.fixture(scope="module", autouse=True)
def short_fits():
    with pytest.MonkeyPatch.context() as patch:
        for name, params in training.PROFILES.items():
            patch.setitem(training.PROFILES, name, dict(params, maxIter=3, maxDepth=3))
        yield


def test_scoring_refuses_without_a_model(spark, tmp_path):
    with pytest.raises(ModelMissingError):
        training_jobs.score_with_saved_model(spark, str(tmp_path), spark.range(1))
    with pytest.raises(ModelMissingError):
        SavedEnsemble.load(spark, str(tmp_path / "ensemble"))


def test_seen_records_add_up_to_the_test_rows(spark):
    root = sf_dir("sf0.001")
    rows = training_jobs.evaluate_seen_records_job(spark, root).collect()
    run = TrainingRun(spark, root)
    whole = run.evaluation(run.fitted("single"), ("test",)).first()
    for name in ("n_rows", "tn", "fp", "fn", "tp"):
        assert sum(r[name] for r in rows) == whole[name]
    assert {r["seen"] for r in rows} == {True, False}


def test_leak_free_run_keeps_the_parts_and_learns_from_training_rows(spark):
    root = sf_dir("sf0.001")
    by_class, leak_free = training_jobs.train_leak_free_job(spark, root).orderBy("strategy").collect()
    assert by_class["n_rows"] == leak_free["n_rows"]
    assert by_class["fn"] + by_class["tp"] == leak_free["fn"] + leak_free["tp"]
    model = LeakFreeRun(spark, root).imputer()
    assert model.n_rows == TrainingRun(spark, root).part("train").count() and not model.class_medians


def test_tuning_measures_every_setting(spark):
    rows = training_jobs.cross_validated_tuning_job(spark, sf_dir("sf0.001"), folds=2, rounds=2).collect()
    assert len(rows) == 4 and sum(r["best"] for r in rows) == 1
    assert all(0.5 < r["mean_auc"] <= 1 for r in rows)


def test_tuning_fits_as_many_rounds_as_the_single_model(spark):
    rows = training_jobs.cross_validated_tuning_job(spark, sf_dir("sf0.001"), folds=2).collect()
    assert {r["rounds"] for r in rows} == {training.PROFILES["single"]["maxIter"]}
