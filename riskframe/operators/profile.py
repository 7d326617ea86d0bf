"""Row-count and missing-value profiles of the unified table.

Each profile is one aggregate pass (partial aggregation on the map side) followed by work on
a result whose size is bounded by the number of columns or sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.registry import FEATURES, SOURCE_COL, TARGET


def _unpivot_struct(pairs: list[tuple[str, ...]]):
    """Helper: explode an array of equally shaped structs built from (name, exprs...)."""
    return F.explode(F.array(*pairs))


def load_report(unified: DataFrame) -> DataFrame:
    """Rows per source and in total (``dataset_source = 'ALL'``), with the share of all rows."""
    per = unified.rollup(SOURCE_COL).agg(
        F.count(F.lit(1)).alias("n_rows"), F.grouping(SOURCE_COL).alias("_g"))
    total = Window.partitionBy()  # over at most (sources + 1) rows
    return per.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col(SOURCE_COL)).alias(SOURCE_COL),
        "n_rows",
        F.try_divide(F.col("n_rows").cast("double"),
                     F.max(F.when(F.col("_g") == 1, F.col("n_rows"))).over(total)).alias("share"),
    )


def drop_null_target_report(unified: DataFrame) -> DataFrame:
    """Rows per source before and after removing rows without a target."""
    return unified.groupBy(SOURCE_COL).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count(F.col(TARGET)).alias("rows_after"),
    )


def drop_null_target(df: DataFrame) -> DataFrame:
    return df.filter(F.col(TARGET).isNotNull())


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count and percentage per column, only columns with nulls.

    Ordered by percentage descending, ties by column order; ``rank`` from 1.
    """
    columns = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"),
                 F.col(f"_m{i}").alias("missing_count"))
        for i, c in enumerate(columns)]))
    long = agg.select("_n", rows.alias("r")).select(
        "r.column_name", "r.pos", "r.missing_count",
        (F.lit(100.0) * F.col("r.missing_count") / F.col("_n")).alias("missing_pct"),
    ).filter(F.col("missing_count") > 0)
    order = Window.orderBy(F.col("missing_pct").desc(), F.col("pos"))  # bounded: one row per column
    return long.select("column_name", "missing_count", "missing_pct",
                       F.row_number().over(order).alias("rank"))


def null_profile_by_source(unified: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Null count of each feature within each source, zero counts included."""
    per = unified.groupBy(SOURCE_COL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f).isNull()).alias(f"_m{i}") for i, f in enumerate(features)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_m{i}").alias("missing_count"))
        for i, f in enumerate(features)]))
    return per.select(SOURCE_COL, "n_rows", rows.alias("r")).select(
        SOURCE_COL, "r.feature", "n_rows", "r.missing_count",
        (F.lit(100.0) * F.col("r.missing_count") / F.col("n_rows")).alias("missing_pct"))


def feature_null_counts(unified: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row: total rows and null count per feature."""
    return unified.agg(F.count(F.lit(1)).alias("n_rows"),
                       *[F.count_if(F.col(f).isNull()).alias(f) for f in features])


def missing_indicator_report(unified: DataFrame, threshold: float = 50.0,
                             features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Which features get a was-missing indicator (null share strictly above ``threshold``)."""
    counts = feature_null_counts(unified, features)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("pos"), F.col(f).alias("nulls"))
        for i, f in enumerate(features)]))
    long = counts.select("n_rows", rows.alias("r")).select(
        "r.feature", "r.nulls",
        F.try_divide(F.lit(100.0) * F.col("r.nulls"), F.col("n_rows")).alias("null_pct"))
    indicator = F.coalesce(F.col("null_pct") > F.lit(float(threshold)), F.lit(False))
    return long.select("feature", "null_pct", indicator.alias("indicator"),
                       F.when(indicator, F.col("nulls")).otherwise(F.lit(0)).cast("long")
                       .alias("flagged_rows"))


def class_balance(df: DataFrame) -> DataFrame:
    """Rows and percentage per target class."""
    per = df.groupBy(TARGET).agg(F.count(F.lit(1)).alias("n_rows"))
    total = Window.partitionBy()  # over one row per class
    return per.select(TARGET, "n_rows",
                      (F.lit(100.0) * F.col("n_rows") / F.sum("n_rows").over(total)).alias("pct"))


def class_weight(df: DataFrame) -> DataFrame:
    """Negatives, positives and their ratio (null when there is no positive)."""
    return df.agg(
        F.count_if(F.col(TARGET) == 0).alias("n_neg"),
        F.count_if(F.col(TARGET) == 1).alias("n_pos"),
    ).select("n_neg", "n_pos",
             F.try_divide(F.col("n_neg").cast("double"), F.col("n_pos").cast("double"))
             .alias("weight"))
