"""Scoring rules for one profile: risk tier, probability breakdown, factor flags and advice.

All rules are column expressions; the thresholds below are the published scoring rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier cut-offs on the class-1 probability, applied in this order after prediction = 1.
TIER_MODERATE_ABOVE = 0.7
TIER_LOW_ABOVE = 0.4
# Breakdown flags on the class-1 probability.
HIGH_FLAG_ABOVE = 0.7
LOW_FLAG_BELOW = 0.3

# Factor flags: (field, risk test, risk code, protective test, protective code), in order.
FACTOR_RULES: tuple[tuple[str, str, float, str, str, float, str], ...] = (
    ("stress_level", ">=", 7.0, "stress_high", "<=", 3.0, "stress_good"),
    ("workload", ">=", 8.0, "workload_heavy", "<=", 4.0, "workload_ok"),
    ("sleep_quality", "<=", 4.0, "sleep_poor", ">=", 7.0, "sleep_good"),
    ("support", "<=", 4.0, "support_limited", ">=", 7.0, "support_strong"),
    ("screen_time", ">=", 12.0, "screen_high", "<=", 6.0, "screen_ok"),
    ("social_media", ">=", 4.0, "social_high", "<=", 2.0, "social_ok"),
)
NO_FACTOR_CODE = "all_normal"

# Advice: (field, risk test, bound, codes) in the order they are listed, then the tier and
# the codes given to everyone.
ADVICE_RULES: tuple[tuple[str, str, float, tuple[str, str]], ...] = (
    ("stress_level", ">=", 7.0, ("stress_1", "stress_2")),
    ("sleep_quality", "<=", 4.0, ("sleep_1", "sleep_2")),
    ("workload", ">=", 8.0, ("workload_1", "workload_2")),
    ("support", "<=", 4.0, ("support_1", "support_2")),
    ("screen_time", ">=", 12.0, ("screen_1", "screen_2")),
    ("social_media", ">=", 4.0, ("social_1", "social_2")),
)
HIGH_TIER_ADVICE = ("urgent_1", "urgent_2")
ALWAYS_ADVICE = ("exercise", "nutrition", "goals")


def _test(c: Column, op: str, bound: float) -> Column:
    return c >= F.lit(bound) if op == ">=" else c <= F.lit(bound)


def label_text(prediction: Column) -> Column:
    return F.when(prediction == 1, F.lit("BURNOUT")).otherwise(F.lit("NO BURNOUT"))


def risk_tier(prediction: Column, p: Column) -> Column:
    """HIGH if predicted 1; else MODERATE above 0.7, LOW above 0.4, else VERY LOW."""
    return (F.when(prediction == 1, F.lit("HIGH"))
            .when(p > F.lit(TIER_MODERATE_ABOVE), F.lit("MODERATE"))
            .when(p > F.lit(TIER_LOW_ABOVE), F.lit("LOW"))
            .otherwise(F.lit("VERY LOW")))


def risk_breakdown(p: Column) -> list[Column]:
    """Class-1 and class-0 probability, percentage (one decimal, half away from zero), flags."""
    return [
        p.alias("p_burnout"),
        (F.lit(1.0) - p).alias("p_no_burnout"),
        F.round(p * F.lit(100.0), 1).alias("risk_pct"),
        (p > F.lit(HIGH_FLAG_ABOVE)).alias("high_flag"),
        (p < F.lit(LOW_FLAG_BELOW)).alias("low_flag"),
    ]


def factor_flags(col=F.col) -> Column:
    """Risk or protective code per factor, in order; ``['all_normal']`` when none applies."""
    codes = []
    for field, op_r, b_r, code_r, op_p, b_p, code_p in FACTOR_RULES:
        c = col(field)
        codes.append(F.when(_test(c, op_r, b_r), F.lit(code_r))
                     .when(_test(c, op_p, b_p), F.lit(code_p)))
    found = F.array_compact(F.array(*codes))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(NO_FACTOR_CODE)))


def advice_codes(high: Column, col=F.col) -> Column:
    """Advice codes in order: triggered factors, the high-tier pair, then the general three."""
    empty = F.array().cast("array<string>")
    parts = [F.when(_test(col(field), op, bound), F.array(*[F.lit(x) for x in codes]))
             .otherwise(empty) for field, op, bound, codes in ADVICE_RULES]
    parts.append(F.when(high, F.array(*[F.lit(x) for x in HIGH_TIER_ADVICE])).otherwise(empty))
    parts.append(F.array(*[F.lit(x) for x in ALWAYS_ADVICE]))
    return F.flatten(F.array(*parts))
