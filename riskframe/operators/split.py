"""Exact stratified train / validation / test split, deterministic for a seed.

Sizes follow the usual two-step rule: test = ceil(test * N); of the R rows left, validation =
ceil(validation / (1 - test) * R); train the rest.  Each class is cut within one row of its
proportional share in every part.

Rows are ordered inside their class by a seeded hash of their key ``(dataset_source,
source_row_id)``, so the assignment depends on content only, never on partitioning or file
order.  Counts per range of hashes show in which few ranges one part ends and the next begins.
All other rows get their part from their hash alone and stay where they are.  The rows of the
ranges in between are ranked exactly: copies are first counted into one row (map-side combined,
so a key holding a third of the table is one row) and expanded again at the end in bounded
chunks that are spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranking import exclusive_prefix_sum, hash_bucket
from riskframe.sources.registry import KEY_COL, SOURCE_COL, TARGET

PARTS = ("test", "validation", "train")
CHUNK = 100_000
RANGE_BITS = 12


def part_sizes(n: int, test: float, validation: float) -> tuple[int, int, int]:
    n_test = math.ceil(test * n)
    rest = n - n_test
    n_val = math.ceil(validation / (1.0 - test) * rest) if validation > 0 else 0
    return n_test, n_val, rest - n_val


def _round_shares(total: int, counts: dict, capacity: dict, prefer: dict) -> dict:
    """Integer shares of ``total`` proportional to ``counts``; each within 1 of its quota.

    Classes are rounded up by ``prefer`` first (those rounded down earlier), then by
    fractional part, then by class order.
    """
    n = sum(counts.values())
    quotas = {c: total * counts[c] / n if n else 0.0 for c in counts}
    shares = {c: min(int(math.floor(q)), capacity[c]) for c, q in quotas.items()}
    left = total - sum(shares.values())
    order = sorted(counts, key=lambda c: (-prefer.get(c, 0), -(quotas[c] - math.floor(quotas[c])), c))
    while left > 0:
        moved = False
        for c in order:
            if left == 0:
                break
            if shares[c] < capacity[c]:
                shares[c] += 1
                left -= 1
                moved = True
        if not moved:
            break
    return shares


def allocate(class_counts: dict, test: float, validation: float) -> dict:
    """Rows per (class, part): ``{class: (n_test, n_validation, n_train)}``."""
    n = sum(class_counts.values())
    n_test, n_val, _ = part_sizes(n, test, validation)
    t = _round_shares(n_test, class_counts, dict(class_counts), {})
    rounded_down = {c: 1 if t[c] < n_test * class_counts[c] / n else 0 for c in class_counts}
    cap = {c: class_counts[c] - t[c] for c in class_counts}
    v = _round_shares(n_val, class_counts, cap, rounded_down)
    return {c: (t[c], v[c], class_counts[c] - t[c] - v[c]) for c in class_counts}


def stratified_split(df: DataFrame, test: float = 0.15, validation: float = 0.15,
                     seed: int = 42, key_cols: tuple[str, ...] = (SOURCE_COL, KEY_COL),
                     label: str = TARGET, split_col: str = "split") -> DataFrame:
    """Add ``split_col`` (test / validation / train) to every row of ``df``."""
    other = [c for c in df.columns if c not in (*key_cols, label)]
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]))
    keyed = keyed.withColumn("_b", hash_bucket(F.col("_h"), RANGE_BITS))
    ranges: dict = {}
    for r in keyed.groupBy(label, "_b").count().orderBy("_b").collect():  # 2^RANGE_BITS rows per class at most
        ranges.setdefault(r[0], []).append((r["_b"], r["count"]))
    cuts = allocate({c: sum(n for _, n in found) for c, found in ranges.items()}, test, validation)
    t_cut, v_cut, offset = F.lit(0), F.lit(0), F.lit(0)
    part, mixed = F.lit("train"), F.lit(False)
    for c, (nt, nv, _) in cuts.items():
        own = F.col(label) == F.lit(c)
        t_cut = F.when(own, F.lit(nt)).otherwise(t_cut)
        v_cut = F.when(own, F.lit(nt + nv)).otherwise(v_cut)
        before, first = 0, {"validation": None, "train": None}  # range from which on a part may hold rows
        for b, n in ranges[c]:
            if any(before < cut < before + n for cut in (nt, nt + nv)):
                here = own & (F.col("_b") == b)
                mixed, offset = mixed | here, F.when(here, F.lit(before)).otherwise(offset)
            if before >= nt and first["validation"] is None:
                first["validation"] = b
            if before >= nt + nv and first["train"] is None:
                first["train"] = b
            before += n
        after = {p: F.lit(False) if b is None else F.col("_b") >= b for p, b in first.items()}
        part = F.when(own, F.when(after["train"], "train").when(after["validation"], "validation").otherwise("test")).otherwise(part)
    mixed = F.coalesce(mixed, F.lit(False))
    whole = keyed.where(~mixed).select(*df.columns, part.alias(split_col))
    grouped = keyed.where(mixed).groupBy(label, "_b", "_h", *key_cols, *other).agg(F.count(F.lit(1)).alias("_m"))
    ranked = exclusive_prefix_sum(grouped.withColumn("_one", F.lit(0)), [label, "_b"], "_one",
                                  ["_h", *key_cols, *other], "_m", "_inside").withColumn("_start", offset + F.col("_inside"))
    start, end = F.col("_start"), F.col("_start") + F.col("_m")

    def overlap(lo, hi):
        return F.greatest(F.lit(0), F.least(end, hi) - F.greatest(start, lo))

    counted = ranked.select(
        *key_cols, label, *other, "_m",
        overlap(F.lit(0), t_cut).alias("_n_test"),
        overlap(t_cut, v_cut).alias("_n_validation"),
        overlap(v_cut, F.lit(1 << 62)).alias("_n_train"))
    single = counted.filter(F.col("_m") == 1).select(
        *key_cols, label, *other,
        F.when(F.col("_n_test") == 1, F.lit("test"))
        .when(F.col("_n_validation") == 1, F.lit("validation"))
        .otherwise(F.lit("train")).alias(split_col))
    def part_chunks(p: str):
        n = F.col(f"_n_{p}")

        def chunk(i):
            return F.struct(F.lit(p).alias("part"), i.alias("idx"),
                            F.least(F.lit(CHUNK), n - i * CHUNK).cast("int").alias("cnt"))

        idx = F.when(n > 0, F.sequence(F.lit(0), F.ceil(n / F.lit(CHUNK)).cast("int") - 1))
        return F.transform(F.coalesce(idx, F.array().cast("array<int>")), chunk)

    chunks = F.flatten(F.array(*[part_chunks(p) for p in PARTS]))
    multi = (counted.filter(F.col("_m") > 1)
             .select(*key_cols, label, *other,
                     F.explode(F.filter(chunks, lambda s: s["cnt"] > 0)).alias("_c"))
             .repartition(*key_cols, "_c")  # spreads the chunks of a hot key over tasks
             .select(*key_cols, label, *other, F.col("_c.part").alias(split_col),
                     F.explode(F.array_repeat(F.lit(1), F.col("_c.cnt"))).alias("_one"))
             .drop("_one"))
    return whole.unionByName(single).unionByName(multi).select(*df.columns, split_col)


def split_report(split_df: DataFrame, label: str = TARGET, split_col: str = "split") -> DataFrame:
    """Rows, share of all rows and positives per part."""
    from pyspark.sql import Window

    per = split_df.groupBy(split_col).agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count_if(F.col(label) == 1).alias("n_pos"))
    total = Window.partitionBy()  # over the three parts
    return per.select(split_col, "n_rows",
                      (F.col("n_rows") / F.sum("n_rows").over(total)).alias("share"), "n_pos")
