"""Missing-value imputation fitted once and applied as a pure projection.

Fit (``fit_imputer``) takes every data-dependent choice from the unified table:

* the null share of each feature over all rows, before any row is dropped;
* features whose share is strictly above the threshold get ``<feature>_was_missing`` and
  are filled with the exact median of their target class (``strategy="class_median"``), or
  with the exact median over training rows only (``strategy="median"``, leak-free);
* other features with nulls are filled with the exact median over all rows;
* a class without any value falls back to the median of the column after the class fill.

The fitted values are a handful of numbers, applied with ``coalesce`` and ``CASE`` on the
target - no join, so the transform stays inside whole-stage code generation.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.quantiles import column_medians
from riskframe.sources.registry import FEATURES, KEY_COL, SOURCE_COL, TARGET

ALL_ROWS = -1  # group key of the all-rows median


def long_values(unified: DataFrame, features: tuple[str, ...] = FEATURES,
                by_class: bool = True) -> DataFrame:
    """One row per (row, feature, group): group ``ALL_ROWS`` always, the target class too."""
    items = []
    for f in features:
        items.append(F.struct(F.lit(f).alias("feature"), F.lit(ALL_ROWS).alias("grp"),
                              F.col(f).cast("double").alias("value")))
        if by_class:
            items.append(F.struct(F.lit(f).alias("feature"),
                                  F.coalesce(F.col(TARGET), F.lit(None)).alias("grp"),
                                  F.col(f).cast("double").alias("value")))
    return (unified.select(F.explode(F.array(*items)).alias("r"))
            .select("r.feature", "r.grp", "r.value")
            .filter(F.col("grp").isNotNull() & F.col("value").isNotNull()))


@dataclass
class ImputationModel:
    """Frozen fill values; ``transform`` applies them to any table of the unified schema."""

    threshold: float
    strategy: str
    n_rows: int
    null_counts: dict[str, int]
    indicators: list[str]
    global_medians: dict[str, float | None]
    class_medians: dict[str, dict[str, float | None]] = field(default_factory=dict)
    fallback_medians: dict[str, float | None] = field(default_factory=dict)

    def indicator_columns(self) -> list[str]:
        return [f"{f}_was_missing" for f in self.indicators]

    def fill_expr(self, feature: str) -> Column:
        c = F.col(feature)
        if feature in self.indicators and self.strategy == "class_median":
            per_class = self.class_medians.get(feature, {})
            fill = None
            for cls, m in sorted(per_class.items()):
                if m is None:
                    continue
                cond = F.col(TARGET) == F.lit(int(cls))
                fill = F.when(cond, F.lit(m)) if fill is None else fill.when(cond, F.lit(m))
            fallback = self.fallback_medians.get(feature)
            if fill is None:
                fill = F.lit(fallback).cast("double")
            else:
                fill = fill.otherwise(F.lit(fallback).cast("double"))
            return F.coalesce(c, fill).cast("double")
        m = self.global_medians.get(feature)
        if m is None:
            return c.cast("double")
        return F.coalesce(c, F.lit(m)).cast("double")

    def transform(self, df: DataFrame, drop_null_target: bool = True) -> DataFrame:
        """Indicators, fills, then rows without a target removed."""
        extra = [c for c in df.columns if c not in (SOURCE_COL, KEY_COL, *FEATURES, TARGET)]
        out = df.select(
            *[F.col(c) for c in (SOURCE_COL, KEY_COL) if c in df.columns],
            *[self.fill_expr(f).alias(f) for f in FEATURES],
            F.col(TARGET),
            *[F.col(f).isNull().cast("int").alias(f"{f}_was_missing") for f in self.indicators],
            *[F.col(c) for c in extra],
        )
        return out.filter(F.col(TARGET).isNotNull()) if drop_null_target else out

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "ImputationModel":
        return cls(**json.loads(text))


def fit_imputer(unified: DataFrame, threshold: float = 50.0, strategy: str = "class_median",
                train: DataFrame | None = None) -> ImputationModel:
    """Fit fill values on ``unified`` (which should be persisted or a written table).

    ``strategy="median"`` fits every median on ``train`` rows (default: all rows) and never
    looks at the target, which keeps held-out rows out of the fill values.
    """
    if strategy not in ("class_median", "median"):
        raise ValueError(f"unknown strategy {strategy!r}")
    counts = unified.agg(F.count(F.lit(1)).alias("n"),
                         *[F.count_if(F.col(f).isNull()).alias(f) for f in FEATURES]).first()
    n_rows = int(counts["n"])
    nulls = {f: int(counts[f]) for f in FEATURES}
    indicators = [f for f in FEATURES if n_rows and 100.0 * nulls[f] / n_rows > threshold]
    source = unified if strategy == "class_median" or train is None else train
    meds = column_medians(source, list(FEATURES), TARGET if strategy == "class_median" else None)
    global_medians = {f: meds.get((f, None), (None, 0))[0] for f in FEATURES}
    class_medians: dict[str, dict[str, float | None]] = {}
    model = ImputationModel(threshold, strategy, n_rows, nulls, indicators, global_medians)
    if strategy == "class_median":
        classes = sorted({k[1] for k in meds if k[1] is not None}
                         | {int(r[0]) for r in unified.select(TARGET).filter(
                             F.col(TARGET).isNotNull()).distinct().collect()})
        for f in indicators:
            class_medians[f] = {str(c): meds.get((f, c), (None, 0))[0] for c in classes}
        model.class_medians = class_medians
        needs_fallback = [f for f in indicators
                          if any(m is None for m in class_medians[f].values())]
        if needs_fallback:
            filled = model.transform(unified)
            after = column_medians(filled, needs_fallback)
            model.fallback_medians = {f: after.get((f, None), (None, 0))[0]
                                      for f in needs_fallback}
    return model


def median_report(unified: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Global exact median and the nulls it fills, per feature."""
    spark = unified.sparkSession
    counts = unified.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in features]).first()
    meds = column_medians(unified, list(features))
    rows = [(f, meds.get((f, None), (None, 0))[0], int(counts[f])) for f in features]
    return spark.createDataFrame(rows, "feature string, median double, filled long")


def class_median_report(unified: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Exact median and null count of each feature within each present target class."""
    spark = unified.sparkSession
    labelled = unified.filter(F.col(TARGET).isNotNull())
    counts = labelled.groupBy(TARGET).agg(
        *[F.count_if(F.col(f).isNull()).alias(f) for f in features]).collect()
    meds = column_medians(labelled, list(features), TARGET)
    rows = []
    for r in counts:
        c = int(r[TARGET])
        for f in features:
            rows.append((f, c, meds.get((f, c), (None, 0))[0], int(r[f])))
    return spark.createDataFrame(rows, "feature string, burnout_target int, median double, "
                                       "filled long")


def fallback_report(unified: DataFrame, model: ImputationModel) -> DataFrame:
    """How ``model`` fills each mostly empty feature per target class, and where it falls back.

    ``fallback`` is true where the class has no value of the feature, so that its nulls take the
    median of the column after the class fills.
    """
    counts = unified.filter(F.col(TARGET).isNotNull()).groupBy(TARGET).agg(
        *[F.count_if(F.col(f).isNull()).alias(f) for f in FEATURES]).collect()  # one row per class
    rows = []
    for r in counts:
        for f in model.indicators:
            own = model.class_medians[f].get(str(r[TARGET]))
            fill = model.fallback_medians.get(f) if own is None else own
            rows.append((f, int(r[TARGET]), int(r[f]), fill, own is None))
    return unified.sparkSession.createDataFrame(
        rows, "feature string, burnout_target int, n_filled long, fill double, fallback boolean")


def mode_report(df: DataFrame, columns: list[str], unknown: str = "Unknown") -> DataFrame:
    """Most frequent non-null text per column, ties to the smallest by code point order.

    Two aggregates (value counts, then the top count per column) and a join on the small
    per-column result; no group is ever gathered in one task.
    """
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
             for c in columns]
    counted = (df.select(F.explode(F.array(*items)).alias("r"))
               .groupBy("r.column_name", "r.value").agg(F.count(F.lit(1)).alias("n")))
    valued = counted.filter(F.col("value").isNotNull())
    top = valued.groupBy("column_name").agg(F.max("n").alias("top"))
    best = (valued.join(top, "column_name").filter(F.col("n") == F.col("top"))
            .groupBy("column_name").agg(F.min("value").alias("mode"), F.first("top").alias("mode_rows")))
    nulls = counted.filter(F.col("value").isNull()).select("column_name", F.col("n").alias("filled"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(best, "column_name", "left").join(nulls, "column_name", "left")
            .select("column_name",
                    F.coalesce(F.col("mode"), F.lit(unknown)).alias("mode"),
                    F.coalesce(F.col("mode_rows"), F.lit(0)).cast("long").alias("mode_rows"),
                    F.coalesce(F.col("filled"), F.lit(0)).cast("long").alias("filled")))
