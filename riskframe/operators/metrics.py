"""Exact evaluation metrics of binary predictions and scores, per group of rows.

Counts come from one aggregate pass.  The rank AUC is exact: rows are first aggregated to
one row per distinct score (positives, negatives), the distinct scores are split into
quantile buckets, and exact prefix sums of negatives over those buckets give, for every
score, the negatives below it.  No step gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import zero_if_null_ratio
from riskframe.operators.ranking import exclusive_prefix_sum


def confusion_counts(df: DataFrame, label: str = "y", prediction: str = "prediction",
                     group_cols: list[str] | None = None) -> DataFrame:
    """``tn, fp, fn, tp`` (and ``n_rows``) per group."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count(F.lit(1)).alias("n_rows")]
    return df.groupBy(*(group_cols or [])).agg(*aggs)


def metric_columns(tn: Column = None, fp: Column = None, fn: Column = None,
                   tp: Column = None) -> list[Column]:
    """Accuracy, precision, recall and F1 from count columns; 0 where a denominator is 0."""
    tn = F.col("tn") if tn is None else tn
    fp = F.col("fp") if fp is None else fp
    fn = F.col("fn") if fn is None else fn
    tp = F.col("tp") if tp is None else tp
    return [
        zero_if_null_ratio(tn + tp, tn + fp + fn + tp).alias("accuracy"),
        zero_if_null_ratio(tp, tp + fp).alias("precision"),
        zero_if_null_ratio(tp, tp + fn).alias("recall"),
        zero_if_null_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def binary_metrics(df: DataFrame, label: str = "y", prediction: str = "prediction",
                   group_cols: list[str] | None = None) -> DataFrame:
    counts = confusion_counts(df, label, prediction, group_cols)
    return counts.select(*(group_cols or []), "n_rows", "tn", "fp", "fn", "tp", *metric_columns())


def roc_auc(df: DataFrame, label: str = "y", score: str = "p",
            group_cols: list[str] | None = None, rows_per_bucket: int = 100_000) -> DataFrame:
    """Exact ROC AUC with ties counted as half: ``auc, n_pos, n_neg`` per group.

    AUC = (pairs with the positive scored higher + half the tied pairs) / (P * N); null when
    a class is empty.
    """
    g = list(group_cols or [])
    y = F.col(label)
    per_score = df.groupBy(*g, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    n_distinct = per_score.count()
    n_buckets = max(1, min(1024, n_distinct // rows_per_bucket))
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = per_score.groupBy(*g).agg(
            F.percentile_approx("_s", probs, 10_000).alias("_bounds"))  # one row per group
        # ``bounds`` has one row per group (at most 1023 cut points each), so it is broadcast.
        keys = g or ["_one"]
        if not g:
            per_score = per_score.withColumn("_one", F.lit(0))
            bounds = bounds.withColumn("_one", F.lit(0))
        bucketed = per_score.join(F.broadcast(bounds), on=keys)
        bucketed = bucketed.withColumn(
            "_b", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_s")))).drop("_bounds")
    else:
        bucketed = per_score.withColumn("_b", F.lit(0))
    ranked = exclusive_prefix_sum(bucketed, g, "_b", ["_s"], "_neg", "_neg_below")
    return ranked.groupBy(*g).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_num"),
        F.sum("_pos").cast("long").alias("n_pos"), F.sum("_neg").cast("long").alias("n_neg"),
    ).select(*g, F.try_divide(F.col("_num"), F.col("n_pos").cast("double") * F.col("n_neg"))
             .alias("auc"), "n_pos", "n_neg")


def class_report(df: DataFrame, label: str = "y", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means."""
    c = confusion_counts(df, label, prediction)
    tn, fp, fn, tp, n = (F.col(x) for x in ("tn", "fp", "fn", "tp", "n_rows"))
    p1, r1 = zero_if_null_ratio(tp, tp + fp), zero_if_null_ratio(tp, tp + fn)
    f1_1 = zero_if_null_ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0 = zero_if_null_ratio(tn, tn + fn), zero_if_null_ratio(tn, tn + fp)
    f1_0 = zero_if_null_ratio(2 * tn, 2 * tn + fn + fp)
    acc = zero_if_null_ratio(tn + tp, n)
    s0, s1 = tn + fp, fn + tp

    def wmean(a, b):
        return zero_if_null_ratio(a * s0 + b * s1, n)

    rows = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"),
                 f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"),
                 f1_1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1"),
                 n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wmean(p0, p1).alias("precision"),
                 wmean(r0, r1).alias("recall"), wmean(f1_0, f1_1).alias("f1"),
                 n.alias("support")),
    )
    return c.select(F.explode(rows).alias("r")).select(
        "r.label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support"))


def evaluation_row(scored: DataFrame, label: str, probability: str, prediction: str,
                   group_cols: list[str]) -> DataFrame:
    """Counts, accuracy, precision, recall, F1 and exact AUC per group in one table."""
    metrics = binary_metrics(scored, label, prediction, group_cols)
    auc = roc_auc(scored, label, probability, group_cols).select(*group_cols, "auc")
    return metrics.join(auc, on=group_cols, how="left")
