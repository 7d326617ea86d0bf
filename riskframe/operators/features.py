"""Interaction features and one-hot source columns, fitted once and applied as a projection.

The fitted ``FeatureModel`` keeps the one-hot vocabulary (source names present at fit time,
lexicographic), the indicator columns, guard fill values and the resulting column order, so
the same columns come out whatever rows are transformed later.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.quantiles import column_medians
from riskframe.sources.registry import FEATURES, KEY_COL, SOURCE_COL, TARGET

INTERACTIONS: tuple[str, ...] = ("stress_sleep_ratio", "digital_overload", "workload_stress")
ONE_HOT_PREFIX = f"{SOURCE_COL}_"


def stress_sleep_ratio(stress: Column, sleep: Column) -> Column:
    """``stress / (sleep + 1)``, null where the divisor is 0."""
    return F.try_divide(stress.cast("double"), sleep.cast("double") + F.lit(1.0))


def product_or_zero(a: Column, b: Column) -> Column:
    """``a * b``, 0 where a factor is null."""
    return F.coalesce(a.cast("double") * b.cast("double"), F.lit(0.0))


def interaction_columns() -> list[Column]:
    return [
        stress_sleep_ratio(F.col("stress_level"), F.col("sleep_quality")).alias("stress_sleep_ratio"),
        product_or_zero(F.col("screen_time"), F.col("social_media")).alias("digital_overload"),
        product_or_zero(F.col("workload"), F.col("stress_level")).alias("workload_stress"),
    ]


def one_hot_columns(values: list[str], column: str = SOURCE_COL) -> list[Column]:
    """One int column per known value, 1 on its rows, else 0; none is dropped."""
    return [F.when(F.col(column) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(f"{column}_{v}")
            for v in values]


def one_hot_report(cleaned: DataFrame, column: str = SOURCE_COL) -> DataFrame:
    """Name, position (from 1, lexicographic) and number of rows set, per one-hot column."""
    from pyspark.sql import Window

    per = cleaned.groupBy(column).agg(F.count(F.lit(1)).alias("n_ones"))
    order = Window.orderBy(column)  # one row per distinct value of a registry-bounded column
    return per.select(F.concat(F.lit(f"{column}_"), F.col(column)).alias("column_name"),
                      F.row_number().over(order).alias("position"), "n_ones")


@dataclass
class FeatureModel:
    """Frozen feature choices: numeric columns, guard fills, vocabulary and column order."""

    numeric: list[str]
    indicators: list[str]
    guard_medians: dict[str, float | None]
    vocabulary: list[str]

    def dummy_columns(self) -> list[str]:
        return [f"{ONE_HOT_PREFIX}{v}" for v in self.vocabulary]

    def feature_names(self) -> list[str]:
        """Model inputs in trained order (everything but the row key and the target)."""
        return [*FEATURES, *self.indicators, *INTERACTIONS, *self.dummy_columns()]

    def table_columns(self) -> list[str]:
        return [KEY_COL, *FEATURES, TARGET, *self.indicators, *INTERACTIONS,
                *self.dummy_columns()]

    def transform(self, cleaned: DataFrame, keep_source: bool = False, also: list[str] | None = None) -> DataFrame:
        """The feature table of cleaned rows, followed by the columns named in ``also``."""
        guarded = []
        for c in cleaned.columns:
            m = self.guard_medians.get(c)
            guarded.append(F.coalesce(F.col(c), F.lit(m)).alias(c) if m is not None else F.col(c))
        base = cleaned.select(*guarded)
        out = base.select(
            *([F.col(SOURCE_COL)] if keep_source else []),
            F.col(KEY_COL),
            *[F.col(f).cast("double").alias(f) for f in FEATURES],
            F.col(TARGET).cast("int").alias(TARGET),
            *[F.col(c).cast("int").alias(c) for c in self.indicators],
            *interaction_columns(),
            *one_hot_columns(self.vocabulary),
            *(also or []),
        )
        return out

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureModel":
        return cls(**json.loads(text))


def fit_features(cleaned: DataFrame) -> FeatureModel:
    """Take the vocabulary and any guard fill values from the cleaned table."""
    indicators = [c for c in cleaned.columns if c.endswith("_was_missing")]
    numeric = [*FEATURES, *indicators]
    stats = cleaned.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in numeric]).first()
    with_nulls = [c for c in numeric if stats[c] > 0]
    guard: dict[str, float | None] = {}
    if with_nulls:
        meds = column_medians(cleaned, with_nulls)
        guard = {c: meds.get((c, None), (None, 0))[0] for c in with_nulls}
    # distinct source names: bounded by the source registry
    vocabulary = sorted(r[0] for r in cleaned.select(SOURCE_COL).distinct().collect()
                        if r[0] is not None)
    return FeatureModel(numeric, indicators, guard, vocabulary)
