"""Training rows as weighted cells: rows that a boosted-tree learner cannot tell apart count as one.

A tree compares a feature with a few thresholds only.  Each value moves to the nearest of as many levels as
the learner has bins, taken from quantiles of the feature, and rows that then agree in all features and the label become one weighted row.  As
the learner cuts halfway between two levels, a row and its cell take the same side.  No row is left out, and the
table grows with the variety of the rows rather than with their number.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 20_000  # row sampling draws groups of equal rows, each at most this fraction of all rows
N_ROWS = "n_rows"


def feature_levels(columns: DataFrame, names: list[str], bins: int) -> list[list[float]]:
    """Up to ``bins`` ascending values per column, the least and the largest among them."""
    shares = [i / (bins - 1) for i in range(bins)]
    row = columns.agg(*[F.percentile_approx(F.when(~F.isnan(c), F.col(c)), shares, 100 * bins).alias(c) for c in names]).first()
    return [sorted({v for v in row[c] or [] if math.isfinite(v)}) or [0.0] for c in names]


def weighted_cells(rows: DataFrame, label: str, n_features: int, bins: int) -> DataFrame:
    """``label``, ``features`` (a vector) and ``n_rows`` of every cell of ``rows``, whose ``features`` are arrays.

    A cell of very many rows is cut into groups, so that sampling rows by group stays fine.
    """
    names = [f"f{i}" for i in range(n_features)]
    columns = rows.select(label, *[F.coalesce(F.col("features")[i], F.lit(0.0)).alias(c) for i, c in enumerate(names)])
    found = feature_levels(columns, names, bins)
    # A value halfway belongs to the lower level, as in a tree.
    cuts = [[-math.inf, *[math.nextafter((a + b) / 2, math.inf) for a, b in zip(x, x[1:])], math.inf] for x in found]
    several = [i for i, x in enumerate(found) if len(x) > 1]
    if several:
        columns = Bucketizer(splitsArray=[cuts[i] for i in several], inputCols=[names[i] for i in several],
                             outputCols=[f"at{i}" for i in several], handleInvalid="keep").transform(columns)
    at = [F.col(f"at{i}").cast("int") if i in several else F.lit(0) for i in range(n_features)]
    cells = columns.select(label, *[a.alias(c) for a, c in zip(at, names)]).groupBy(label, *names).agg(
        F.count("*").alias(N_ROWS)).persist()
    most = max(1, (cells.agg(F.sum(N_ROWS)).first()[0] or 0) // GROUPS)
    # "keep" gives invalid values a place after the last level; they count as the largest.
    values = [F.element_at(F.array(*[F.lit(v) for v in x]), F.least(F.col(c) + 1, F.lit(len(x)))) for c, x in zip(names, found)]
    first = F.explode(F.sequence(F.lit(0), F.col(N_ROWS) - 1, F.lit(most)))
    return cells.select(label, array_to_vector(F.array(*values)).alias("features"), N_ROWS, first.alias("first")).select(
        label, "features", F.least(F.lit(most), F.col(N_ROWS) - F.col("first")).alias(N_ROWS))
