"""Ready-to-run jobs over a data folder: each takes ``(spark, data_root)``, returns a DataFrame.

``data_root`` holds one Parquet table per input (``burnout_survey.parquet`` and so on).
Jobs that need prepared tables use a ``PreparationRun``, which writes each stage once below
the session's checkpoint folder and reuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import correlation as corr_ops
from riskframe.operators import profile
from riskframe.operators.features import interaction_columns, one_hot_report
from riskframe.operators.impute import (
    class_median_report,
    fallback_report,
    long_values,
    median_report,
    mode_report,
)
from riskframe.operators.quantiles import approx_medians
from riskframe.operators.unify import UNIFIED_COLUMNS, derive_target, recode_report
from riskframe.operators.trend import company_burnout_trend
from riskframe.plans.run import QUARANTINE_SCHEMA, PreparationRun
from riskframe.session import path_exists, path_fingerprint, table_path, work_dir
from riskframe.sources.exports import SOURCE as SURVEY_EXPORT
from riskframe.sources.exports import write_export_outputs
from riskframe.sources.ingest import read_table
from riskframe.sources.labels import attach_labels
from riskframe.sources.registry import FEATURES, KEY_COL, SOURCE_COL, TARGET


# --- ingest and unify -------------------------------------------------------------------
def ingest_sources_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Load report per registered source; rejected rows go to the run's quarantine table."""
    run = PreparationRun(spark, data_root)
    run.quarantine()
    return run.ingest_report().select("source", "table_name", "rows_read", "rows_rejected",
                                      "rows_loaded")


def _export_outputs(spark: SparkSession, data_root: str) -> str:
    """Folder of the typed rows and quarantined lines of the survey export, written once per input."""
    out = work_dir(spark, "exports", path_fingerprint(spark, [table_path(data_root, SURVEY_EXPORT)]))
    if not path_exists(spark, f"{out}/rows/_SUCCESS"):  # written last
        write_export_outputs(read_table(spark, data_root, SURVEY_EXPORT), out)
    return out


def ingest_survey_export_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Typed rows of the delivered survey lines; lines that do not fit go to a quarantine table."""
    return spark.read.parquet(f"{_export_outputs(spark, data_root)}/rows")


def quarantine_report_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Rows set aside per source and reason, counted in the written quarantine tables."""
    lines = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{_export_outputs(spark, data_root)}/quarantine")
    rows = PreparationRun(spark, data_root).quarantine().unionByName(lines)
    return rows.groupBy("source", "reason").agg(F.count("*").alias("n_rows"))


def company_burnout_trend_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Monthly responses and share burned out per employer."""
    return company_burnout_trend(read_table(spark, data_root, "burnout_survey"))


def imputer_fallback_report_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Fills of the mostly empty features per class, and which of them fell back."""
    run = PreparationRun(spark, data_root)
    return fallback_report(run.unified(), run.imputer())


def attach_labels_job(spark: SparkSession, data_root: str) -> DataFrame:
    """The one-hot feature file with the label file's burn rate, matched by row position."""
    feats = spark.read.schema(_schema("extra_features")).parquet(f"{data_root}/extra_features.parquet")
    labels = spark.read.schema(_schema("extra_labels")).parquet(f"{data_root}/extra_labels.parquet")
    return attach_labels(feats, labels, key="row_pos")


def _schema(table: str):
    from riskframe.sources.registry import TABLE_SCHEMAS

    return TABLE_SCHEMAS[table]


def build_unified_table_job(spark: SparkSession, data_root: str) -> DataFrame:
    """The unified table, written partitioned by source and read back."""
    return PreparationRun(spark, data_root).unified().select(*UNIFIED_COLUMNS)


def derive_target_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Binary target of every loaded row by its source's rule."""
    return derive_target(PreparationRun(spark, data_root).ingested().tables)


def recode_values_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Raw text values of recoded features per source, with code and row count."""
    return recode_report(PreparationRun(spark, data_root).ingested().tables)


def load_report_job(spark: SparkSession, data_root: str) -> DataFrame:
    return profile.load_report(PreparationRun(spark, data_root).unified())


def drop_null_target_job(spark: SparkSession, data_root: str) -> DataFrame:
    return profile.drop_null_target_report(PreparationRun(spark, data_root).unified())


def null_profile_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Missing values per unified column, written before cleaning."""
    return PreparationRun(spark, data_root).null_profile_before()


def null_profile_by_source_job(spark: SparkSession, data_root: str) -> DataFrame:
    return profile.null_profile_by_source(PreparationRun(spark, data_root).unified())


def missing_indicator_job(spark: SparkSession, data_root: str) -> DataFrame:
    return profile.missing_indicator_report(PreparationRun(spark, data_root).unified())


def impute_median_job(spark: SparkSession, data_root: str) -> DataFrame:
    return median_report(PreparationRun(spark, data_root).unified())


def impute_class_median_job(spark: SparkSession, data_root: str) -> DataFrame:
    return class_median_report(PreparationRun(spark, data_root).unified())


def approx_medians_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Per-feature approximate medians (bounded sketches) with exact value counts."""
    unified = PreparationRun(spark, data_root).unified()
    long = long_values(unified, FEATURES, by_class=False)
    found = approx_medians(long, ["feature"])
    names = spark.createDataFrame([(f, i) for i, f in enumerate(FEATURES)], "feature string, pos int")
    return (names.join(found, "feature", "left")
            .select("feature", "approx_median",
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values")))


def impute_mode_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Most frequent raw text of the employee survey's text columns."""
    survey = read_table(spark, data_root, "burnout_survey")
    return mode_report(survey, ["date_of_joining", "gender", "company_type", "wfh_setup_available"])


# --- cleaned table ----------------------------------------------------------------------
def clean_unified_table_job(spark: SparkSession, data_root: str) -> DataFrame:
    run = PreparationRun(spark, data_root)
    model = run.imputer()
    return run.cleaned().select(SOURCE_COL, KEY_COL, *FEATURES, TARGET, *model.indicator_columns())


def null_total_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Null cells before and after cleaning, indicators added and rows kept."""
    run = PreparationRun(spark, data_root)
    cols = [*FEATURES, TARGET]
    before = run.unified().agg(
        sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0)).alias("nulls_before"))
    cleaned = run.cleaned()
    model = run.imputer()
    after = cleaned.agg(
        sum((F.count_if(F.col(c).isNull()) for c in cleaned.columns), F.lit(0)).alias("nulls_after"),
        F.count(F.lit(1)).alias("rows_after"))
    one = F.lit(0).alias("_one")
    return before.select("*", one).join(F.broadcast(after.select("*", one)), "_one").select(
        F.col("nulls_before").cast("long"), F.col("nulls_after").cast("long"),
        F.lit(len(model.indicators)).cast("int").alias("indicators"),
        F.col("rows_after").cast("long"))


def class_balance_job(spark: SparkSession, data_root: str) -> DataFrame:
    return profile.class_balance(PreparationRun(spark, data_root).cleaned())


def class_weight_job(spark: SparkSession, data_root: str) -> DataFrame:
    return profile.class_weight(PreparationRun(spark, data_root).cleaned())


def ratio_feature_job(spark: SparkSession, data_root: str) -> DataFrame:
    cleaned = PreparationRun(spark, data_root).cleaned()
    return cleaned.select(SOURCE_COL, KEY_COL, interaction_columns()[0])


def product_features_job(spark: SparkSession, data_root: str) -> DataFrame:
    cleaned = PreparationRun(spark, data_root).cleaned()
    return cleaned.select(SOURCE_COL, KEY_COL, *interaction_columns()[1:])


def one_hot_source_job(spark: SparkSession, data_root: str) -> DataFrame:
    return one_hot_report(PreparationRun(spark, data_root).cleaned())


# --- correlations -----------------------------------------------------------------------
def _matrix(spark: SparkSession, data_root: str):
    run = PreparationRun(spark, data_root)
    cleaned = run.cleaned()
    columns = corr_ops.numeric_columns(cleaned)
    name = "reports/corr_matrix"
    if not run.done(name):
        corr_ops.corr_matrix(cleaned, columns).coalesce(1).write.mode("overwrite").parquet(
            run.path(name))
    return spark.read.parquet(run.path(name)), columns


def corr_matrix_job(spark: SparkSession, data_root: str) -> DataFrame:
    m, _ = _matrix(spark, data_root)
    return m.select("i", "j", "feature_i", "feature_j", "corr")


def target_corr_rank_job(spark: SparkSession, data_root: str) -> DataFrame:
    return corr_ops.target_corr_rank(*_matrix(spark, data_root))


def top_positive_job(spark: SparkSession, data_root: str) -> DataFrame:
    return corr_ops.top_positive(*_matrix(spark, data_root))


def top_negative_job(spark: SparkSession, data_root: str) -> DataFrame:
    return corr_ops.top_negative(*_matrix(spark, data_root))


def collinear_pairs_job(spark: SparkSession, data_root: str) -> DataFrame:
    return corr_ops.collinear_pairs(_matrix(spark, data_root)[0])


def lower_triangle_job(spark: SparkSession, data_root: str) -> DataFrame:
    return corr_ops.lower_triangle(_matrix(spark, data_root)[0]).select(
        "i", "j", "feature_i", "feature_j", "corr")


def focused_matrix_job(spark: SparkSession, data_root: str) -> DataFrame:
    return corr_ops.focused_matrix(*_matrix(spark, data_root))


# --- feature table and splits -----------------------------------------------------------
def build_feature_table_job(spark: SparkSession, data_root: str) -> DataFrame:
    run = PreparationRun(spark, data_root)
    model = run.feature_model()
    name = "reports/feature_order"
    if not run.done(name):
        spark.createDataFrame([(i, c) for i, c in enumerate(model.table_columns())],
                              "position int, column_name string").coalesce(1).write.mode(
            "overwrite").parquet(run.path(name))
    return run.features().select(*model.table_columns())


def assign_splits_job(spark: SparkSession, data_root: str) -> DataFrame:
    run = PreparationRun(spark, data_root)
    split = run.split_features()
    name = "reports/split_sizes"
    if not run.done(name):
        from riskframe.operators.split import split_report

        split_report(split).coalesce(1).write.mode("overwrite").parquet(run.path(name))
    return split.select(SOURCE_COL, KEY_COL, TARGET, "split")


def split_report_job(spark: SparkSession, data_root: str) -> DataFrame:
    from riskframe.operators.split import split_report

    return split_report(PreparationRun(spark, data_root).split_features())


def standard_scale_job(spark: SparkSession, data_root: str) -> DataFrame:
    """The seven features standardised with train-row mean and population deviation."""
    from riskframe.operators.scale import fit_standard_scaler

    run = PreparationRun(spark, data_root)
    split = run.split_features().select(SOURCE_COL, KEY_COL, "split", *FEATURES)
    scaler = fit_standard_scaler(split.filter(F.col("split") == "train"), list(FEATURES))
    return scaler.transform(split).select(SOURCE_COL, KEY_COL, "split", *FEATURES)


# --- loss logs --------------------------------------------------------------------------
def best_iteration_job(spark: SparkSession, data_root: str) -> DataFrame:
    from riskframe.operators.fitlog import best_iteration

    return best_iteration(read_table(spark, data_root, "fit_log"))


def fit_time_report_job(spark: SparkSession, data_root: str) -> DataFrame:
    from riskframe.operators.fitlog import fit_time_report

    return fit_time_report(read_table(spark, data_root, "fit_log"))


# --- profile requests -------------------------------------------------------------------
def _checked_requests(spark: SparkSession, data_root: str) -> DataFrame:
    from riskframe.operators.requests import domain_check

    return domain_check(read_table(spark, data_root, "profile_requests"))


def domain_check_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Parsed fields and violations per request; invalid requests written to a reject table."""
    from riskframe.operators.requests import rejected_requests
    from riskframe.session import fresh_dir

    checked = _checked_requests(spark, data_root)
    rejects = fresh_dir(spark, "rejects", "domain_check")
    rejected_requests(checked).write.mode("overwrite").parquet(rejects)
    return checked


def factor_flags_job(spark: SparkSession, data_root: str) -> DataFrame:
    from riskframe.operators.requests import request_factors, valid_requests

    return request_factors(valid_requests(_checked_requests(spark, data_root)))


def align_features_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Valid requests as vectors in the trained feature order of the feature table."""
    from riskframe.operators.requests import align_features, valid_requests

    order = PreparationRun(spark, data_root).feature_model().feature_names()
    return align_features(valid_requests(_checked_requests(spark, data_root)), order)
