"""Declared input schemas and the registry of survey sources.

Every source is read with the schema below, never inferred.  A ``SourceSpec`` says how one
source maps onto the seven shared features and the binary burnout target.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven shared features, in the unified column order.
FEATURES: tuple[str, ...] = (
    "stress_level",
    "workload",
    "sleep_quality",
    "support",
    "screen_time",
    "social_media",
    "work_setup",
)
TARGET = "burnout_target"
SOURCE_COL = "dataset_source"
KEY_COL = "source_row_id"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


D, I, L, S, TS = DoubleType(), IntegerType(), LongType(), StringType(), TimestampType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "burnout_survey": _schema(
        ("response_id", L), ("employee_code", S), ("company_id", L), ("date_of_joining", S),
        ("gender", S), ("company_type", S), ("wfh_setup_available", S), ("designation", D),
        ("resource_allocation", D), ("mental_fatigue_score", D), ("burn_rate", D),
        ("submitted_at", TS), ("ingested_at", TS),
    ),
    "extra_features": _schema(
        ("row_pos", L), ("designation", D), ("resource_allocation", D),
        ("mental_fatigue_score", D), ("gender_male", I), ("company_type_service", I),
        ("wfh_setup_available_yes", I),
    ),
    "extra_labels": _schema(("row_pos", L), ("burn_rate", D)),
    "workplace_survey": _schema(
        ("employee_id", L), ("age", I), ("department", S), ("work_hours_per_week", D),
        ("stress_level", D), ("remote_work", S), ("has_mental_health_support", S),
        ("job_satisfaction", D), ("burnout_risk", I),
    ),
    "student_resilience": _schema(
        ("student_id", L), ("anxiety_score", D), ("stress_level", D), ("sleep_hours", D),
        ("sentiment_score", D), ("mental_health_status", I),
    ),
    "student_stress": _schema(
        ("record_id", L), ("anxiety_level", I), ("study_load", I), ("sleep_quality", I),
        ("social_support", I), ("stress_level", I),
    ),
    "tech_usage": _schema(
        ("user_id", L), ("age", I), ("stress_level", D), ("screen_time_hours", D),
        ("social_media_platforms_used", I), ("sleep_hours", D), ("mood_score", D),
    ),
    "screen_time_survey": _schema(
        ("person_id", L), ("stress_level", S), ("screen_time_hours", D),
        ("social_media_usage_hours", D), ("sleep_hours", D), ("mental_health_status", S),
    ),
    "healthcare_survey": _schema(
        ("worker_id", L), ("role", S), ("stress_level", D), ("access_to_eaps", S),
        ("burnout_frequency", S), ("comments", S),
    ),
    "profile_requests": _schema(
        ("request_id", L), ("received_at", TS), ("stress_level", S), ("workload", S),
        ("sleep_quality", S), ("support", S), ("screen_time", S), ("social_media", S),
        ("work_setup", S),
    ),
    "survey_export": _schema(("line_id", L), ("file_name", S), ("line", S)),
    "fit_log": _schema(
        ("run_id", L), ("model", S), ("iter", I), ("split", S), ("logloss", D),
        ("passed_ms", L), ("remaining_ms", L), ("logged_at", TS),
    ),
}

# Text recodes, exact text match with a default for anything else (null included).
WORK_SETUP_CODES = {"Yes": 1.0, "No": 0.0, "Hybrid": 0.5}
WORK_SETUP_DEFAULT = 0.0
SUPPORT_CODES = {"Yes": 1.0, "No": 0.0}
SUPPORT_DEFAULT = 0.0
STRESS_LEVEL_CODES = {"Low": 3.0, "Medium": 6.0, "High": 9.0}
STRESS_LEVEL_DEFAULT = 6.0


@dataclass(frozen=True)
class Recode:
    """Map exact text values to numbers; everything else becomes ``default``."""

    codes: dict[str, float]
    default: float


@dataclass(frozen=True)
class SourceSpec:
    """How one registered source becomes unified rows.

    ``features`` maps a shared feature to the source column; features not listed are null,
    except ``work_setup`` which is always recoded (absent gives its default).  ``recodes``
    lists features whose source column is text.  ``target`` turns the target column into a
    boolean or 0/1 int; null results give 0.  ``label_table`` names a second file whose
    rows pair with the feature file by ``row_pos``.  ``reject_null_target`` quarantines rows whose
    target value is null because the rule is a plain cast that cannot give 0/1 for them.
    """

    name: str
    table: str
    key: str
    features: dict[str, str]
    target_column: str | None
    target: Callable[[Column], Column] | None
    recodes: dict[str, Recode] = field(default_factory=dict)
    label_table: str | None = None
    label_key: str | None = None
    reject_null_target: bool = False

    def signature(self) -> tuple:
        """Everything but the name: sources with equal signatures share one scan."""
        return (
            self.table, self.key, tuple(sorted(self.features.items())), self.target_column,
            self.target, tuple(sorted((k, tuple(sorted(v.codes.items())), v.default)
                                      for k, v in self.recodes.items())),
            self.label_table,
        )


def _burn_rate_high(c: Column) -> Column:
    return c > F.lit(0.5)


def _as_is(c: Column) -> Column:
    return c.cast("int")


def _at_least_2(c: Column) -> Column:
    return c >= F.lit(2)


def _at_least_1(c: Column) -> Column:
    return c >= F.lit(1)


def _low_mood(c: Column) -> Column:
    return c < F.lit(5)


def _poor_or_fair(c: Column) -> Column:
    return c.isin("Poor", "Fair")


def _often(c: Column) -> Column:
    return c == F.lit("Often")


_WORK_SETUP = Recode(WORK_SETUP_CODES, WORK_SETUP_DEFAULT)
_SUPPORT = Recode(SUPPORT_CODES, SUPPORT_DEFAULT)
_STRESS = Recode(STRESS_LEVEL_CODES, STRESS_LEVEL_DEFAULT)

_BURNOUT_FEATURES = {
    "stress_level": "mental_fatigue_score",
    "workload": "resource_allocation",
    "work_setup": "wfh_setup_available",
}

SOURCES: tuple[SourceSpec, ...] = (
    SourceSpec("employee_burnout", "burnout_survey", "response_id", _BURNOUT_FEATURES,
               "burn_rate", _burn_rate_high, {"work_setup": _WORK_SETUP}),
    SourceSpec("hackerearth_burnout", "burnout_survey", "response_id", _BURNOUT_FEATURES,
               "burn_rate", _burn_rate_high, {"work_setup": _WORK_SETUP}),
    SourceSpec("workplace_mental", "workplace_survey", "employee_id",
               {"stress_level": "stress_level", "support": "has_mental_health_support",
                "work_setup": "remote_work"},
               "burnout_risk", _as_is, {"work_setup": _WORK_SETUP, "support": _SUPPORT},
               reject_null_target=True),
    SourceSpec("student_resilience", "student_resilience", "student_id",
               {"stress_level": "anxiety_score", "workload": "stress_level",
                "sleep_quality": "sleep_hours", "support": "sentiment_score"},
               "mental_health_status", _at_least_2, {"work_setup": _WORK_SETUP}),
    SourceSpec("student_stress", "student_stress", "record_id",
               {"stress_level": "anxiety_level", "workload": "study_load",
                "sleep_quality": "sleep_quality", "support": "social_support"},
               "stress_level", _at_least_1, {"work_setup": _WORK_SETUP}),
    SourceSpec("tech_usage", "tech_usage", "user_id",
               {"stress_level": "stress_level", "sleep_quality": "sleep_hours",
                "screen_time": "screen_time_hours",
                "social_media": "social_media_platforms_used"},
               "mood_score", _low_mood, {"work_setup": _WORK_SETUP}),
    SourceSpec("screen_time", "screen_time_survey", "person_id",
               {"stress_level": "stress_level", "sleep_quality": "sleep_hours",
                "screen_time": "screen_time_hours",
                "social_media": "social_media_usage_hours"},
               "mental_health_status", _poor_or_fair,
               {"work_setup": _WORK_SETUP, "stress_level": _STRESS}),
    SourceSpec("healthcare_mental", "healthcare_survey", "worker_id",
               {"stress_level": "stress_level", "support": "access_to_eaps"},
               "burnout_frequency", _often, {"work_setup": _WORK_SETUP, "support": _SUPPORT}),
    SourceSpec("additional_train", "extra_features", "row_pos",
               {"stress_level": "mental_fatigue_score", "workload": "resource_allocation",
                "work_setup": "wfh_setup_available_yes"},
               "burn_rate", _burn_rate_high, {"work_setup": _WORK_SETUP},
               label_table="extra_labels", label_key="row_pos"),
)

SOURCE_NAMES: tuple[str, ...] = tuple(s.name for s in SOURCES)


def spec(name: str) -> SourceSpec:
    for s in SOURCES:
        if s.name == name:
            return s
    raise KeyError(f"no registered source named {name!r}")
