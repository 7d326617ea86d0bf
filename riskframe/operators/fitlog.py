"""Reports over per-round loss logs of boosted-tree fits.

Lines written twice after a restart are exact copies; they are removed with one
``dropDuplicates`` on the line key (shuffle on the key; each key holds a couple of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Planned boosting rounds per model profile.
PLANNED_ROUNDS = {"single": 300, "conservative": 400, "aggressive": 300, "balanced": 350}


def distinct_lines(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["run_id", "split", "iter"])


def best_iteration(log: DataFrame) -> DataFrame:
    """Per run and split: rounds, round and value of the least loss, final round and loss."""
    lines = distinct_lines(log)
    return lines.groupBy("run_id", "split").agg(
        F.first("model").alias("model"),
        F.count(F.lit(1)).cast("int").alias("n_rounds"),
        F.min_by(F.struct("iter", "logloss"), F.struct("logloss", "iter")).alias("_best"),
        F.max_by(F.struct("iter", "logloss"), "iter").alias("_last"),
    ).select("run_id", "split", "model", "n_rounds",
             F.col("_best.iter").cast("int").alias("best_iter"),
             F.col("_best.logloss").alias("best_logloss"),
             F.col("_last.iter").cast("int").alias("final_iter"),
             F.col("_last.logloss").alias("final_logloss"))


def fit_time_report(log: DataFrame, planned: dict[str, int] = PLANNED_ROUNDS) -> DataFrame:
    """Per run (training split): rounds, elapsed ms at the last round, ms per round, early stop."""
    lines = distinct_lines(log.filter(F.col("split") == "learn"))
    per = lines.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.count(F.lit(1)).cast("int").alias("n_rounds"),
        F.max_by("passed_ms", "iter").cast("long").alias("total_ms"))
    plan = F.lit(None).cast("int")
    for model, rounds in planned.items():
        plan = F.when(F.col("model") == model, F.lit(rounds)).otherwise(plan)
    return per.select("run_id", "model", "n_rounds", "total_ms",
                      (F.col("total_ms") / F.col("n_rounds")).alias("ms_per_round"),
                      F.coalesce(F.col("n_rounds") < plan, F.lit(False)).alias("stopped_early"))
