"""Exact and approximate medians per group, without holding a group in one task.

``exact_medians`` is a distributed selection: for every group it keeps a value range known
to hold the wanted rank, splits that range into equal-width buckets, counts rows per bucket
in one aggregate (map-side combined, so a hot group costs no more than any other) and
narrows the range to the bucket that holds the rank.  When a range holds few rows its
distinct values are fetched and the rank is read off directly.  Only bucket counts - at most
``buckets`` rows per open group - ever reach the driver; the data itself stays on the
executors.  The median of an even count is the mean of the two middle values.

``column_medians`` does the same for several columns of a wide table at once.  Its tasks count whole
columns with numpy, so no row is multiplied by the number of columns and groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def _key(row, group_cols: list[str]) -> tuple:
    return tuple(row[c] for c in group_cols)


def median_map(values: DataFrame, group_cols: list[str], value_col: str = "value",
               buckets: int = 1024, direct_limit: int = 4096) -> dict[tuple, tuple[float, int]]:
    """Exact median and value count per group, as ``{group key: (median, n)}``.

    ``values`` should be cheap to re-scan (persisted or read from a written table): each
    narrowing round is one aggregate pass over it.  Only groups holding a value appear.
    Group keys must not be null.  Infinite values, which have no place in a range of buckets, are
    set aside like missing ones.
    """
    spark: SparkSession = values.sparkSession
    v = F.col(value_col).cast("double")
    data = values.select(*[F.col(c) for c in group_cols], v.alias("_v")).filter(
        F.abs("_v") < float("inf"))  # neither null nor infinite; NaN is larger than all
    stats = data.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    ).collect()  # one row per group

    # open[(group, which)] = [lo, hi, rank within [lo, hi] (1-based)]
    open_: dict[tuple, list] = {}
    found: dict[tuple, float] = {}
    counts: dict[tuple, int] = {}
    for r in stats:
        g = _key(r, group_cols)
        n = r["_n"]
        counts[g] = n
        for which, rank in (("a", (n + 1) // 2), ("b", n // 2 + 1)):
            open_[(g, which)] = [r["_lo"], r["_hi"], rank, n]

    def range_frame(items: list[tuple[tuple, list]]) -> DataFrame:
        schema = StructType(
            [StructField(c, values.schema[c].dataType, True) for c in group_cols]
            + [StructField("_which", DoubleType(), False),
               StructField("_rlo", DoubleType(), False),
               StructField("_rhi", DoubleType(), False)])
        rows = [(*g, 0.0 if which == "a" else 1.0, float(st[0]), float(st[1]))
                for (g, which), st in items]
        return spark.createDataFrame(rows, schema)

    while open_:
        for k in [k for k, st in open_.items() if st[0] == st[1]]:
            found[k] = open_.pop(k)[0]
        if not open_:
            break
        small = {k: st for k, st in open_.items() if st[3] <= direct_limit}
        wide = {k: st for k, st in open_.items() if st[3] > direct_limit}
        if small:
            ranges = F.broadcast(range_frame(list(small.items())))  # one row per open group
            hits = (data.join(ranges, on=group_cols)
                    .filter((F.col("_v") >= F.col("_rlo")) & (F.col("_v") <= F.col("_rhi")))
                    .groupBy(*group_cols, "_which", "_v").agg(F.count(F.lit(1)).alias("_c"))
                    .collect())  # at most direct_limit rows per open group
            by_key: dict[tuple, list] = {}
            for r in hits:
                k = (_key(r, group_cols), "a" if r["_which"] == 0.0 else "b")
                by_key.setdefault(k, []).append((r["_v"], r["_c"]))
            for k, st in small.items():
                seen = 0
                for value, c in sorted(by_key.get(k, [])):
                    seen += c
                    if seen >= st[2]:
                        found[k] = value
                        break
                open_.pop(k)
        if wide:
            ranges = F.broadcast(range_frame(list(wide.items())))  # one row per open group
            width = F.col("_rhi") - F.col("_rlo")
            bucket = F.least(F.floor((F.col("_v") - F.col("_rlo")) / width * F.lit(buckets)),
                             F.lit(buckets - 1)).cast("int")
            hist = (data.join(ranges, on=group_cols)
                    .filter((F.col("_v") >= F.col("_rlo")) & (F.col("_v") <= F.col("_rhi")))
                    .groupBy(*group_cols, "_which", bucket.alias("_b"))
                    .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bl"),
                         F.max("_v").alias("_bh"))
                    .collect())  # at most `buckets` rows per open group
            by_key = {}
            for r in hist:
                k = (_key(r, group_cols), "a" if r["_which"] == 0.0 else "b")
                by_key.setdefault(k, []).append((r["_b"], r["_c"], r["_bl"], r["_bh"]))
            for k, st in wide.items():
                before = 0
                for _, c, bl, bh in sorted(by_key.get(k, [])):
                    if before + c >= st[2]:
                        open_[k] = [bl, bh, st[2] - before, c]
                        break
                    before += c

    result = {}
    for g, n in counts.items():
        a, b = found.get((g, "a")), found.get((g, "b"))
        result[g] = (None if a is None or b is None else (a + b) / 2.0, n)
    return result


#: Column, group (``None``: all rows), and the least and largest value of a range to count in.
Range = tuple[str, int | None, float, float]


def _counts_in_ranges(columns: list[str], ranges: list[Range], buckets: int):
    """Per range and bucket: the number of values, the least and the largest one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(ranges), buckets), np.int64)
        least, most = np.full(count.shape, np.inf), np.full(count.shape, -np.inf)
        for batch in batches:
            group, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for k, (column, own, lo, hi) in enumerate(ranges):
                v = values[columns.index(column)]
                inside = (v >= lo) & (v <= hi)
                v = v[inside if own is None else inside & (group == own)]
                scale = 1.0 if np.isfinite(hi - lo) else 0.5
                at = np.minimum((v * scale - lo * scale) / (hi * scale - lo * scale) * buckets, buckets - 1).astype(np.int64)
                count[k] += np.bincount(at, minlength=buckets)
                np.minimum.at(least[k], at, v)
                np.maximum.at(most[k], at, v)
        k, b = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(k.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(count[k, b]),
                                          pa.array(least[k, b]), pa.array(most[k, b])], ["range", "bucket", "n", "lo", "hi"])
    return run


def column_medians(df: DataFrame, columns: list[str], group_col: str | None = None,
                   buckets: int = 1024) -> dict[tuple[str, int | None], tuple[float, int]]:
    """Exact median and value count per column, as ``{(column, group): (median, n)}``.

    The group ``None`` is all rows; with the integer column ``group_col``, which has few values, each of
    them is a group too.  Null, NaN and infinite values are set aside, and columns without others are
    left out.  ``df`` should be cheap to re-scan, as ``values`` of ``median_map``.
    """
    group = F.col(group_col) if group_col else F.lit(None)
    data = df.select(group.cast("double").alias("_group"), *[F.col(c).cast("double").alias(c) for c in columns])
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in columns}
    stats = data.groupBy("_group").agg(*[f(v).alias(f"{f.__name__}_{c}") for c, v in finite.items() for f in (F.count, F.min, F.max)])
    found: dict[tuple[str, int | None], tuple[int, float, float]] = {}
    for row in stats.collect():  # one row per group
        for c in columns:
            n, lo, hi = row[f"count_{c}"], row[f"min_{c}"], row[f"max_{c}"]
            for key in {(c, None), (c, None if row["_group"] is None else int(row["_group"]))} if n else ():
                before = found.get(key, (0, lo, hi))
                found[key] = (before[0] + n, min(before[1], lo), max(before[2], hi))
    # Both middle values of each group: the range they lie in and their rank there, from 1.
    middle = {(key, rank): (lo, hi, rank) for key, (n, lo, hi) in found.items() for rank in ((n + 1) // 2, n // 2 + 1)}
    while wide := {w: m for w, m in middle.items() if m[0] < m[1]}:
        ranges = sorted({(*key, *wide[key, rank][:2]) for key, rank in wide}, key=str)
        counted = data.mapInArrow(_counts_in_ranges(columns, ranges, buckets), "range int, bucket int, n long, lo double, hi double")
        parts: dict[Range, list] = {r: [] for r in ranges}
        for r in counted.groupBy("range", "bucket").agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect():
            parts[ranges[r["range"]]].append((r["bucket"], r["n"], r["lo"], r["hi"]))  # at most ``buckets`` per range
        for (key, rank), (lo, hi, left) in wide.items():
            for _, n, least, most in sorted(parts[(*key, lo, hi)]):
                if left <= n:
                    middle[key, rank] = (least, most, left)
                    break
                left -= n
    return {key: ((middle[key, (n + 1) // 2][0] + middle[key, n // 2 + 1][0]) / 2.0, n) for key, (n, _, _) in found.items()}


def exact_medians(values: DataFrame, group_cols: list[str], value_col: str = "value",
                  buckets: int = 1024, direct_limit: int = 4096) -> DataFrame:
    """Exact median per group as a small DataFrame: group columns, ``median``, ``n``."""
    found = median_map(values, group_cols, value_col, buckets, direct_limit)
    out_rows = [(*g, m, n) for g, (m, n) in sorted(found.items(), key=lambda kv: str(kv[0]))]
    schema = StructType(
        [StructField(c, values.schema[c].dataType, True) for c in group_cols]
        + [StructField("median", DoubleType(), True), StructField("n", LongType(), False)])
    return values.sparkSession.createDataFrame(out_rows, schema)


def approx_medians(values: DataFrame, group_cols: list[str], value_col: str = "value",
                   accuracy: int = 10000) -> DataFrame:
    """Approximate median per group with ``percentile_approx`` and the exact value count.

    The returned value is a data value whose rank is within ``n / accuracy`` of the middle;
    the sketch per group has bounded size, so this holds at any scale in one pass.
    """
    v = F.col(value_col).cast("double")
    return values.groupBy(*group_cols).agg(
        F.percentile_approx(v, 0.5, accuracy).alias("approx_median"),
        F.count(v).alias("n_values"))
