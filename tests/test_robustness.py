"""Odd inputs that once stopped a job: infinite values, equal points, damaged files."""

from __future__ import annotations

import pytest

from riskframe.operators.oversample import smote
from riskframe.operators.quantiles import median_map
from riskframe.plans.run import PreparationRun
from riskframe.session import checkpoint_root
from riskframe.sources.ingest import SourceLoadError, read_table


def test_median_sets_infinite_values_aside(spark):
    values = spark.range(10_001).selectExpr("'a' AS g", "double(id) AS value").unionByName(
        spark.createDataFrame([("a", float("inf")), ("a", float("-inf")), ("a", None)], "g string, value double"))
    assert median_map(values, ["g"]) == {("a",): (5000.0, 10_001)}


def test_oversampling_of_equal_minority_rows(spark):
    rows = [("s", k, 0, float(k), 1.0) for k in range(12)] + [("s", 100 + k, 1, 5.0, 2.0) for k in range(4)]
    train = spark.createDataFrame(rows, "source string, row_id long, target int, a double, b double")
    out = smote(train, ["a", "b"], "target", k=3, seed=1)
    made = [r for r in out.collect() if r["target"] == 1]
    assert len(made) == 12 and all(list(r["features"]) == [5.0, 2.0] for r in made)


def test_damaged_file_names_its_source(spark, tmp_path):
    (tmp_path / "tech_usage.parquet").write_bytes(b"PAR1 this is not a table, made up for the test PAR1")
    with pytest.raises(SourceLoadError, match="tech_usage"):
        read_table(spark, str(tmp_path), "tech_usage")


def test_runs_are_keyed_by_inputs_and_settings(spark, tmp_path):
    first, again, other = (PreparationRun(spark, str(tmp_path), threshold=t).run_dir for t in (50.0, 50.0, 99.0))
    assert first == again != other


def test_configured_checkpoint_folder_is_used_itself(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default=None: "/tmp/a-shared-folder")
    assert checkpoint_root(spark) == "/tmp/a-shared-folder"
