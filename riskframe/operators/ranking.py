"""Exact running sums in a global order without a single-partition window.

Rows carry a ``bucket`` that is monotone in the wanted order (top bits of a hash, or a
quantile bucket of a score).  Totals per bucket form a small table; its prefix sums give each
bucket's offset, and a window partitioned by bucket adds the running sum inside it.  Work is
spread over as many tasks as there are buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_bucket(h: Column, bits: int) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash: monotone in ``h``."""
    return F.shiftright(h, 64 - bits).cast("int")


def exclusive_prefix_sum(df: DataFrame, partition_cols: list[str], bucket_col: str,
                         order_cols: list[str], weight_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = sum of ``weight_col`` over rows before this one in the order
    (``partition_cols`` are independent orders, e.g. one per class).

    The bucket table holds one row per (partition, bucket) and is broadcast; callers bound
    the bucket count.
    """
    totals = df.groupBy(*partition_cols, bucket_col).agg(F.sum(weight_col).alias("_bt"))
    w_b = (Window.partitionBy(*partition_cols).orderBy(bucket_col)
           .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*partition_cols, bucket_col,
                            F.coalesce(F.sum("_bt").over(w_b), F.lit(0)).alias("_off"))
    w_in = (Window.partitionBy(*partition_cols, bucket_col).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1))
    inside = df.withColumn("_in", F.coalesce(F.sum(weight_col).over(w_in), F.lit(0)))
    return (inside.join(F.broadcast(offsets), on=[*partition_cols, bucket_col])
            .withColumn(out_col, (F.col("_off") + F.col("_in")).cast("long"))
            .drop("_off", "_in"))


def bucket_bits(n_rows: int, rows_per_bucket: int = 200_000, lo: int = 4, hi: int = 16) -> int:
    """Hash-bucket bits so that a bucket holds about ``rows_per_bucket`` rows."""
    bits = lo
    while bits < hi and (n_rows >> bits) > rows_per_bucket:
        bits += 1
    return bits
