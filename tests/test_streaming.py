"""Survey rows appended to a unified table, and daily figures of arriving requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskframe.operators.unify import read_unified, union_sources, write_unified
from riskframe.session import table_path
from riskframe.sources.ingest import ingest_sources
from riskframe.streaming.survey import start_survey_append
from tests.conftest import rows_match, sf_dir


def test_append_keeps_the_table_and_adds_each_row_once(spark, tmp_path):
    root, unified = sf_dir("sf0.001"), str(tmp_path / "unified")
    rows = union_sources(ingest_sources(spark, root).tables)
    streamed = F.col("dataset_source").isin("employee_burnout", "hackerearth_burnout")
    write_unified(rows.where(~streamed), unified)
    survey = spark.read.parquet(table_path(root, "burnout_survey"))
    for wave in (0, 1):  # the second start goes on from the checkpoint of the first
        survey.where(F.pmod(F.xxhash64("response_id"), F.lit(2)) == wave).write.mode("append").parquet(str(tmp_path / "landing"))
        start_survey_append(spark, str(tmp_path / "landing"), unified, str(tmp_path / "checkpoint")).awaitTermination()
    assert rows_match(read_unified(spark, unified).collect(), rows.select(*read_unified(spark, unified).columns).collect())
