"""Exact Jaccard similarity join over word shingles, by pivots, regions and recursion.

Jaccard distance is a metric, and so is the size of the symmetric difference.  The join uses
both, because unrelated texts all lie at a Jaccard distance near 1 from any document, where
pivots taken from the documents cannot tell them apart:

1. Documents with equal shingle sets form one class, which takes part once.
2. Each class is replicated to neighbourhoods, within windows that the triangle inequality of the symmetric
   difference sets, so that linked classes meet in one.  From ``PARTS_FROM`` on, linked sets differ in few
   shingles: these are dealt by hash into more parts than can differ (``SizeLevels``), and sets meet by an equal
   part, which unrelated texts don't have.  Below it such parts would be too small to tell texts apart: there
   the first shingles of a fixed order are the meeting points, with the most frequent left out as far as the
   bound allows (``window_sizes``).
3. In a neighbourhood document pivots separate: each class goes to the region of its nearest pivot, and to
   every other one that is at most twice the distance bound farther (``voronoi``).  Regions split again until
   they are small or pivots no longer divide them, and are then compared exactly.

No step emits all pairs of a group: regions return a spanning forest of their links.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.spool import Spool
from riskframe.llm.words import WordHasher, mix, shingle_set
from riskframe.session import table_path

LEAF = 8
PIVOTS = 16
REGION_LIMIT = 4096
PARTS_FROM = Fraction("0.9")
FILTER_BITS = 1 << 25
_SEEDS = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25))


def extra(n: int) -> int:
    """Common shingles that two linked sets of at least ``n`` shingles are made to show."""
    return n // 10 + 1


def window_sizes(n: int, threshold: Fraction) -> tuple[int, int]:
    """For a set of ``n`` shingles: how many of its first ones to meet others by, and how many of the most frequent
    of those may be left out without losing a link."""
    least = ceil(threshold * n)
    return min(n, n - least + extra(n)), extra(least) - 1


class SizeLevels:
    """In how many parts to compare sets, by size.

    Sizes form levels such that linked sets lie in the same level or in neighbouring ones.  A set takes part
    in its own level and in the next.  Sets linked there differ in at most ``d`` shingles, so of ``d + spare`` parts
    at least ``spare`` are equal.
    """

    def __init__(self, threshold: Fraction):
        self.bounds, self.parts = [1], []
        while self.bounds[-1] < 1 << 32:
            self.bounds.append(int(self.bounds[-1] / threshold) + 1)
            d = int((1 - threshold) / (1 + threshold) * 2 * (self.bounds[-1] - 1))
            self.parts.append((d, 2 + d // 12))

    def signatures(self, s: np.ndarray) -> np.ndarray:
        """A hash of every part of a set.

        Parts without shingles count only if a set has ``spare`` of them; with fewer, linked sets have another
        equal part.
        """
        if not len(s):
            return s
        own, found = bisect_right(self.bounds, len(s)) - 1, []
        values = mix(s ^ _SEEDS[0])
        for level in (own, own + 1):
            d, spare = self.parts[level]
            if d:  # otherwise only equal sets are linked
                n = d + spare
                part = (s % np.uint64(n)).astype(np.int64)
                total = np.zeros(n, np.uint64)
                np.add.at(total, part, values)
                filled = np.bincount(part, minlength=n) > 0
                named = mix(total ^ mix(np.uint64(level << 32) + np.arange(n, dtype=np.uint64)))
                found.append(named[filled] if n - filled.sum() < spare else named)
        return np.concatenate(found) if found else s[:0]


def _linked(common: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: Fraction) -> np.ndarray:
    return threshold.denominator * common >= threshold.numerator * (a + b - common)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all sets of one small region, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, (_, column) = owner[shared], np.unique(column[shared], return_inverse=True)
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 8_000_000 // len(sets))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (start, start + width))
        block = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        block[owner[lo:hi], column[lo:hi] - start] = 1
        total += block @ block.T
    return total.astype(np.int64)


def pivot_distances(sets: list[np.ndarray], pivots: list[np.ndarray]) -> np.ndarray:
    """Jaccard distance of every set from every pivot."""
    flat = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    out = np.empty((len(sets), len(pivots)))
    for k, pivot in enumerate(pivots):
        at = np.minimum(np.searchsorted(pivot, flat), len(pivot) - 1)
        common = np.add.reduceat((pivot[at] == flat).astype(np.int64), starts)
        out[:, k] = 1 - common / (sizes + len(pivot) - common)
    return out


def voronoi(distances: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Which sets belong to which pivot's region.

    If x is nearest to p and d(x, y) <= e, then d(y, p) <= d(y, q) + 2e for every pivot q, so a
    set within that margin of its nearest pivot is replicated to p.
    """
    margin = 2 * float(1 - threshold) + 1e-9
    return distances <= distances.min(axis=1, keepdims=True) + margin


class _Forest:
    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)


def join_region(sets: list[np.ndarray], threshold: Fraction, leaf: int = LEAF) -> list[int]:
    """Component of each set of a region: the index of the first set it is connected to."""
    forest = _Forest(len(sets))
    sizes = np.array([len(s) for s in sets])
    todo = [np.arange(len(sets))]
    while todo:
        region = todo.pop()
        members = [sets[i] for i in region]
        if len(region) > leaf:
            picks = np.linspace(0, len(region) - 1, min(PIVOTS, len(region) // 2)).astype(int)
            inside = voronoi(pivot_distances(members, [members[i] for i in picks]), threshold)
            if (inside.sum(axis=0) ** 2).sum() <= 0.5 * len(region) ** 2:  # else comparing all of it costs less
                parts = {region[inside[:, k]].tobytes() for k in range(inside.shape[1])}
                todo += [p for p in (np.frombuffer(b, region.dtype) for b in parts) if len(p) > 1]
                continue
        n = sizes[region]
        links = np.triu(_linked(common_counts(members), n[:, None], n[None, :], threshold), 1)
        for i, j in zip(*np.nonzero(links), strict=True):
            forest.join(int(region[i]), int(region[j]))
    return [forest.root(i) for i in range(len(sets))]


def _fingerprint(s: np.ndarray) -> tuple[int, int]:
    return tuple(int(mix(s ^ seed).sum(dtype=np.uint64).astype(np.int64)) for seed in _SEEDS)


def _profiles(width: int, threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, levels = WordHasher(), SizeLevels(threshold) if threshold >= PARTS_FROM else None
        for batch in batches:
            sizes, prints, marks = [], [], []
            for text in batch.column(1):
                s = shingle_set(hasher.hashes(text.as_py()), width)
                sizes.append(len(s))
                prints.append(_fingerprint(s) if len(s) else (None, None))
                marks.append((levels.signatures(s) if levels else s[:window_sizes(len(s), threshold)[0]]).view(np.int64))
            ends = np.cumsum([0] + [len(x) for x in marks]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(marks) if marks else np.array([], np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
                 pa.array([p[1] for p in prints], pa.int64()), lists], ["doc_id", "n", "f1", "f2", "marks"])
    return run


def _region_sets(rows: pd.DataFrame, width: int, hasher: WordHasher) -> tuple[list[int], list[np.ndarray]]:
    """The sets of a region; a repeated doc_id with another text is told apart by fingerprint."""
    found: dict[int, np.ndarray] = {}
    for node, f1, text in zip(rows["node"], rows["f1"], rows["text"], strict=True):
        s = shingle_set(hasher.hashes(text), width)
        if len(s) and _fingerprint(s)[0] == f1:
            found[int(node)] = s
    return list(found), list(found.values())


def _solve(width: int, threshold: Fraction):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, sets = _region_sets(rows.sort_values("node"), width, WordHasher())
        roots = join_region(sets, threshold) if sets else []
        return pd.DataFrame({"a": nodes, "b": [nodes[r] for r in roots]}, dtype="int64")
    return run


def _split(width: int, threshold: Fraction):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        hasher = WordHasher()
        nodes, sets = _region_sets(rows[~rows["is_pivot"]], width, hasher)
        ids, centres = _region_sets(rows[rows["is_pivot"]].sort_values("node"), width, hasher)
        if not sets:
            return pd.DataFrame({"parent": [], "centre": [], "node": []}, dtype="int64")
        at, to = np.nonzero(voronoi(pivot_distances(sets, centres), threshold))
        return pd.DataFrame({"parent": rows["region"].iloc[0], "centre": np.array(ids)[to],
                             "node": np.array(nodes)[at]})
    return run


def _bounded_regions(members: DataFrame, texts: DataFrame, width: int, threshold: Fraction,
                     limit: int, spool: Spool) -> DataFrame:
    """Split regions of more than ``limit`` classes around document pivots until none is left.

    A region that pivots do not shrink is dealt into blocks, and every pair of blocks becomes a
    region, so that all its pairs still meet in tasks of bounded size.
    """
    done, level = None, 0
    while True:
        sized = members.join(members.groupBy("region").agg(F.count("*").alias("size")), "region")
        small = sized.where(F.col("size") <= limit).select("region", "node")
        done = small if done is None else done.unionByName(small)
        large = spool.write(sized.where(F.col("size") > limit), f"large-{level}")
        if large.isEmpty():
            return done
        chunks = F.ceil(F.col("size") / limit).cast("int")
        picked = (large.groupBy("region", F.pmod(F.xxhash64("node", F.lit(level)), F.lit(PIVOTS)).alias("k"))
                  .agg(F.min("node").alias("node"), F.max(chunks).alias("chunks")))
        rows = large.withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int")).join(texts, "node")
        centres = (picked.join(texts, "node")
                   .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
        shape = ("region", "chunk", "node", "f1", "text")
        both = rows.select(*shape, F.lit(False).alias("is_pivot")).unionByName(
            centres.select(*shape, F.lit(True).alias("is_pivot")))
        parts = spool.write(both.groupBy("region", "chunk").applyInPandas(
            _split(width, threshold), "parent long, centre long, node long"), f"parts-{level}")
        shrunk = (parts.groupBy("parent", "centre").agg(F.count("*").alias("part"))
                  .groupBy("parent").agg(F.max("part").alias("most"))
                  .join(large.select(F.col("region").alias("parent"), "size").distinct(), "parent")
                  .select("parent", (F.col("most") <= 0.7 * F.col("size")).alias("shrunk"), "size"))
        shrunk = spool.write(shrunk, f"shrunk-{level}")
        members = (parts.join(shrunk.where("shrunk"), "parent")
                   .select(F.xxhash64("parent", "centre", F.lit(level)).alias("region"), "node"))
        blocks = F.ceil(F.col("size") * 2.5 / limit).cast("int")
        pairs = (large.join(shrunk.where("NOT shrunk").select(F.col("parent").alias("region")), "region")
                 .withColumn("own", F.pmod(F.xxhash64("node", F.lit("block")), blocks).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                 .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"),
                                    F.lit(level)).alias("region"), "node"))
        done = done.unionByName(pairs)
        level += 1


def _equal_parts(profiles: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the fingerprints of sets with an equal part and the first set that has it."""
    parts = profiles.where("doc_id IS NOT NULL").select("f1", F.explode("marks").alias("part"))
    return (parts.withColumn("first", F.min("f1").over(Window.partitionBy("part")))
            .where("f1 != first").select(F.col("f1").alias("a"), F.col("first").alias("b")).distinct())


def _common_shingles(profiles: DataFrame, threshold: Fraction, spool: Spool) -> DataFrame:
    """Links ``a``, ``b`` between the fingerprints of sets with a common shingle in their windows and the first
    set that has it."""
    classes = spool.write(profiles.where("doc_id IS NOT NULL AND f1 IS NOT NULL").groupBy("f1").agg(
        F.first("n").alias("n"), F.first("marks").alias("marks")), "windows")
    visits = classes.select("f1", "n", F.explode("marks").alias("shingle"))
    met = visits.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    least = F.ceil(F.col("n") * threshold.numerator / F.lit(threshold.denominator) - 1e-9)
    commonest_first = Window.partitionBy("f1").orderBy(F.desc("seen"), "shingle")
    kept = spool.write(visits.join(met, "shingle").withColumn("rank", F.row_number().over(commonest_first))
                       .where(F.col("rank") > F.floor(least / 10)).select("f1", "shingle"), "kept")
    first = kept.groupBy("shingle").agg(F.min("f1").alias("b"))
    return kept.join(first, "shingle").where("f1 != b").select(F.col("f1").alias("a"), "b").distinct()


def _mostly_listed(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts whose ``node`` is listed, and a few others, without a shuffle of the texts.

    Listed nodes set bits in a table of at most ``FILTER_BITS`` / 64 rows, which is broadcast.
    """
    def place(node):
        return F.pmod(F.xxhash64(node), F.lit(FILTER_BITS))
    bits = (nodes.select(place("node").alias("place")).groupBy(F.shiftright("place", 6).alias("block"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")))
    return (texts.withColumn("place", place("node")).withColumn("block", F.shiftright("place", 6))
            .join(F.broadcast(bits), "block").where(F.expr("shiftright(bits, int(place % 64)) & 1 = 1")).select(texts.columns))


def similar_classes(docs: DataFrame, width: int = 5, threshold: Fraction | str = "0.8",
                    region_limit: int = REGION_LIMIT) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Two documents link when the Jaccard similarity of their sets of distinct ``width``-word
    shingles is at least ``threshold``.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id of the group.

    A text with fewer words than ``width`` is one shingle; null, empty and blank texts have none
    and stay alone.  Repeated rows are copies.  A null ``doc_id`` gets the group of its text, or
    null if no other document belongs to it.  Only ``doc_id`` and ``text`` are read.
    """
    spark, threshold = docs.sparkSession, Fraction(threshold)
    spool = Spool(spark, "jaccard")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = spool.write(texts.mapInArrow(
        _profiles(width, threshold), "doc_id long, n long, f1 long, f2 long, marks array<long>"), "profiles")
    classes = spool.write(profiles.where("f1 IS NOT NULL").groupBy("f1", "f2").agg(F.min("doc_id").alias("node")), "classes")
    meetings = _equal_parts(profiles) if threshold >= PARTS_FROM else _common_shingles(profiles, threshold, spool)
    near = connected_components(meetings, spool, "near").select(F.col("component").alias("region"), F.col("node").alias("f1"))
    members = spool.write(near.join(classes.where("node IS NOT NULL"), "f1").select("region", "node", "f1"), "members")
    listed = _mostly_listed(texts.select(F.col("doc_id").alias("node"), "text"), members)
    near_texts = members.select("node", "f1").join(listed, "node")
    members = members.select("region", "node")
    regions = _bounded_regions(members, near_texts, width, threshold, region_limit, spool)
    links = (regions.join(near_texts, "node").groupBy("region")
             .applyInPandas(_solve(width, threshold), "a long, b long"))
    groups = connected_components(links, spool, "links")
    labels = spool.write(classes.select("f1", "f2", "node").join(groups, "node", "left").select(
        "f1", "f2", F.coalesce("component", "node").alias("component_id")), "labels")
    return profiles.join(labels, ["f1", "f2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, width: int = 5, threshold: str = "0.8") -> DataFrame:
    """``docs`` with one document of each group of ``similar_classes``: the one with the smallest
    ``doc_id``.

    All columns stay as they are.  Of repeated rows one stays.  A row without ``doc_id`` stays if its
    text has no words or no other document has its group.
    """
    groups = similar_classes(docs, width, threshold)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    again = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept if again else kept.dropDuplicates()


def near_duplicate_groups(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups of near copies in ``documents``: three-word shingles, similarity 0.9 or more."""
    return similar_classes(spark.read.parquet(table_path(data_root, "documents")), 3, "0.9")
