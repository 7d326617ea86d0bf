"""CSV deliveries: typed rows, broken records, and labels paired by position over many files."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from riskframe.sources.csv_files import file_schema, land_csv_table, load_csv_sources
from riskframe.sources.ingest import SourceLoadError
from riskframe.sources.registry import spec


def write(folder, table, *files, header=None):
    (folder / f"{table}.csv").mkdir(parents=True)
    for k, rows in enumerate(files):
        with open(folder / f"{table}.csv" / f"{k:03}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n")
            out.writerow(header or file_schema(table).names)
            out.writerows(rows)


def cut(rows, *at):
    at = [0, *at, len(rows)]
    return [rows[a:b] for a, b in zip(at, at[1:])]


FEATURES = [["1", str(k % 9), str(k), "0", "1", "1"] for k in range(40)]
FEATURES[7] = ["1", "2"]  # too few fields
FEATURES[12] = ["1", "many", "3", "0", "1", "1"]  # text in a number
LABELS = [["0.9"] if k % 3 == 0 else ["0.1"] for k in range(45)]
LABELS[5], LABELS[6] = [""], ["high"]


@pytest.mark.parametrize("feature_cuts, label_cuts", [((), ()), ((1, 8, 8, 30), (13, 40)), (tuple(range(1, 40)), (44,))])
def test_labels_pair_by_position(spark, tmp_path, feature_cuts, label_cuts):
    write(tmp_path, "extra_features", *cut(FEATURES, *feature_cuts))
    write(tmp_path, "extra_labels", *cut(LABELS, *label_cuts))
    got = load_csv_sources(spark, str(tmp_path), str(tmp_path / "out"), (spec("additional_train"),))
    rows = {r["source_row_id"]: (r["stress_level"], r["burnout_target"]) for r in got.collect()}
    assert rows == {k: (float(k), int(k % 3 == 0)) for k in range(40) if k not in (6, 7, 12)}
    rejects = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {(r["table_name"], r["source_row_id"], r["reason"]) for r in rejects} == {
        ("extra_features", 7, "schema mismatch"), ("extra_features", 12, "schema mismatch"),
        ("extra_labels", 6, "schema mismatch"), ("extra_features", 6, "no target")}
    assert next(r["record"] for r in rejects if r["source_row_id"] == 12) == '"1","many","3","0","1","1"'


def test_features_beyond_the_labels_are_set_aside(spark, tmp_path):
    write(tmp_path, "extra_features", FEATURES[:5])
    write(tmp_path, "extra_labels", LABELS[:3])
    got = load_csv_sources(spark, str(tmp_path), str(tmp_path / "out"), (spec("additional_train"),))
    assert sorted(r["source_row_id"] for r in got.collect()) == [0, 1, 2]
    rejects = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert sorted(r["source_row_id"] for r in rejects.collect()) == [3, 4]


def test_text_fields_stay_as_they_are(spark, tmp_path):
    comments = ['two\nlines, a "quote"', " Yes ", "", "ÜBER\r\n", "NaN"]
    write(tmp_path, "healthcare_survey", *[[[str(k), "nurse", "3.5" if k else "NaN", " Yes", "Often", c]] for k, c in enumerate(comments)], [])
    rows, broken = land_csv_table(spark, str(tmp_path), "healthcare_survey", str(tmp_path / "out"))
    got = rows.orderBy("worker_id").collect()
    assert [r["comments"] for r in got] == [c or None for c in comments] and broken.isEmpty()
    assert got[0]["stress_level"] is None and got[1]["access_to_eaps"] == " Yes"


def test_missing_or_other_files_stop_the_job(spark, tmp_path):
    with pytest.raises(SourceLoadError, match="no files"):
        load_csv_sources(spark, str(tmp_path), str(tmp_path / "out"), (spec("tech_usage"),))
    write(tmp_path, "extra_labels", [["1"]], header=["something"])
    with pytest.raises(SourceLoadError):
        land_csv_table(spark, str(tmp_path), "extra_labels", str(tmp_path / "out"))
