"""Pair a feature file with its label file by row position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_labels(features: DataFrame, labels: DataFrame, key: str = "row_pos",
                  keep_unmatched: bool = True, matched_col: str | None = None) -> DataFrame:
    """Left-join the label columns onto the feature rows on the explicit position ``key``.

    Matching is by key value, never by file order, so any reordering of either file gives
    the same rows.  Label rows without a feature row are dropped.  With ``matched_col`` the
    result carries a boolean telling whether a label row was found.  Both sides hold one
    row per position, so this is a plain equi-join that Spark may broadcast or sort-merge.
    """
    label_cols = [c for c in labels.columns if c != key]
    right = labels.select(F.col(key), *[F.col(c) for c in label_cols],
                          F.lit(True).alias("_matched"))
    joined = features.join(right, on=key, how="left" if keep_unmatched else "inner")
    out = [F.col(c) for c in features.columns] + [F.col(c) for c in label_cols]
    if matched_col:
        out.append(F.coalesce(F.col("_matched"), F.lit(False)).alias(matched_col))
    return joined.select(*out)
