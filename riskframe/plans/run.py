"""A resumable preparation run: every stage writes its output and is skipped once written.

The run folder lies below the session's shared checkpoint folder and is keyed by a
fingerprint of the input files, so a rerun after a stop resumes from the last finished stage,
and later jobs over the same inputs reuse the written tables instead of recomputing them.
Reading a written table also cuts the lineage between stages.
"""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.impute import ImputationModel, fit_imputer
from riskframe.operators.unify import UNIFIED_COLUMNS, read_unified, union_sources, write_unified
from riskframe.session import path_exists, path_fingerprint, table_path, work_dir, write_parts
from riskframe.sources.ingest import Ingested, ingest_sources, write_ingest_outputs
from riskframe.sources.registry import SOURCES, TABLE_SCHEMAS, SourceSpec

QUARANTINE_SCHEMA = ("table_name string, source_row_id long, reason string, record string, "
                     "source string")
_ADDRESS = re.compile(r" at 0x[0-9a-f]+")  # of a function in a printed setting; differs by session
#: Part of every run's key; raise it when a stage gives other results for the same inputs.
STAGES_VERSION = 4
SOURCE_TABLES = sorted({s.table for s in SOURCES} | {s.label_table for s in SOURCES if s.label_table})


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text document (metadata) to the shared file system."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r[0] for r in spark.read.text(path).collect())


class PreparationRun:
    """Stages from raw sources to the split feature table, each written once."""

    def __init__(self, spark: SparkSession, data_root: str, run_dir: str | None = None,
                 specs: tuple[SourceSpec, ...] = SOURCES, threshold: float = 50.0):
        self.spark = spark
        self.data_root = data_root
        self.specs = specs
        self.threshold = threshold
        if run_dir is None:
            tables = [table_path(data_root, t) for t in SOURCE_TABLES]
            settings = hashlib.sha256(_ADDRESS.sub("", repr((STAGES_VERSION, specs, threshold))).encode()).hexdigest()[:12]
            run_dir = work_dir(spark, "runs", f"{path_fingerprint(spark, tables)}-{settings}")
        self.run_dir = run_dir.rstrip("/")
        self._ingested: Ingested | None = None

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def done(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    # stage: ingest -------------------------------------------------------------------
    def ingested(self) -> Ingested:
        if self._ingested is None:
            self._ingested = ingest_sources(self.spark, self.data_root, self.specs)
        return self._ingested

    def ingest_report(self) -> DataFrame:
        if not (self.done("ingest/load_report") and self.done("ingest/quarantine")):
            write_ingest_outputs(self.ingested(), self.path("ingest"))
        return self.spark.read.parquet(self.path("ingest/load_report"))

    def quarantine(self) -> DataFrame:
        self.ingest_report()
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.path("ingest/quarantine"))

    # stage: unified ------------------------------------------------------------------
    def unified(self) -> DataFrame:
        if not self.done("unified"):
            write_unified(union_sources(self.ingested().tables, self.specs), self.path("unified"))
        return read_unified(self.spark, self.path("unified"))

    # stage: clean --------------------------------------------------------------------
    def imputer(self) -> ImputationModel:
        meta = self.path("clean_model")
        if not self.done("clean_model"):
            model = fit_imputer(self.unified(), self.threshold)
            write_text(self.spark, meta, model.to_json())
        return ImputationModel.from_json(read_text(self.spark, meta))

    def null_profile_before(self) -> DataFrame:
        from riskframe.operators.profile import null_profile

        if not self.done("reports/null_profile"):
            unified = self.unified()
            null_profile(unified, list(UNIFIED_COLUMNS)).coalesce(1).write.mode(
                "overwrite").parquet(self.path("reports/null_profile"))
        return self.spark.read.parquet(self.path("reports/null_profile"))

    def cleaned(self) -> DataFrame:
        if not self.done("cleaned"):
            self.null_profile_before()
            model = self.imputer()
            model.transform(self.unified()).write.mode("overwrite").parquet(self.path("cleaned"))
        return self.spark.read.parquet(self.path("cleaned"))

    # stage: features -----------------------------------------------------------------
    def feature_model(self):
        from riskframe.operators.features import FeatureModel, fit_features

        meta = self.path("feature_model")
        if not self.done("feature_model"):
            write_text(self.spark, meta, fit_features(self.cleaned()).to_json())
        return FeatureModel.from_json(read_text(self.spark, meta))

    def features(self) -> DataFrame:
        if not self.done("features"):
            model = self.feature_model()
            model.transform(self.cleaned(), keep_source=True).write.mode("overwrite").parquet(
                self.path("features"))
        model = self.feature_model()
        return self.spark.read.parquet(self.path("features")).select(
            "dataset_source", *model.table_columns())

    # stage: splits -------------------------------------------------------------------
    def split_name(self, test: float, validation: float, seed: int) -> str:
        return f"splits_t{test}_v{validation}_s{seed}"

    def split_features(self, test: float = 0.15, validation: float = 0.15,
                       seed: int = 42) -> DataFrame:
        """The feature table with its ``split`` column (train / validation / test)."""
        from riskframe.operators.split import stratified_split

        name = self.split_name(test, validation, seed)
        if not self.done(name):
            feats = self.features()
            write_parts(stratified_split(feats, test=test, validation=validation, seed=seed), "split", self.path(name))
        model = self.feature_model()
        return self.spark.read.parquet(self.path(name)).select(
            "dataset_source", *model.table_columns(), "split")

    def read_json(self, name: str) -> dict:
        return json.loads(read_text(self.spark, self.path(name)))
