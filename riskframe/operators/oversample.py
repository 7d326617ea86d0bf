"""Minority oversampling by interpolation towards exact nearest minority neighbours.

``smote`` raises the minority class to the majority count.  Each synthetic row is
``a + t (b - a)`` for a minority row ``a``, one of its ``k`` nearest other minority rows ``b``
(Euclidean; copies are separate points) and ``t`` in [0, 1).  Choices of ``a``, ``b`` and ``t``
come from seeded hashes of row content, so the same input and seed give the same rows on any
partitioning.

Exact neighbours without comparing all pairs (``exact_knn``):

* identical vectors are counted into one point with a multiplicity (a key holding a third of
  the rows is one point);
* a tree of axis splits, learned from a bounded sample, deals the points to blocks of near
  points.  The splits only decide how much work there is, never which neighbours are found;
* each point is compared with its own block first.  Its ``k``-th distance there is an upper
  bound of the true radius, so only blocks whose bounding box lies within that radius can
  hold a nearer point, and the point is compared with those as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ranking import bucket_bits, exclusive_prefix_sum, hash_bucket

CHUNK = 100_000


SPLIT_SAMPLE = 50_000  # points that the block splits are learned from
MEETINGS = 20_000  # points that one task compares with a block
CELLS = 4_000_000  # distances held at a time
FOUND = "id long, nid long, dist double, nm long"


def _matrix(vectors) -> np.ndarray:
    """One row per vector; a missing value counts as 0."""
    return np.nan_to_num(np.array([*vectors], dtype=float), nan=0.0, posinf=1e150, neginf=-1e150)


def block_splits(sample: np.ndarray, n_blocks: int) -> list[tuple[int, float, int, int]]:
    """A tree of axis splits with about ``n_blocks`` leaves, as ``(axis, threshold, left, right)``.

    The widest axis is cut near its median.  A negative child is the leaf ``-child - 1``.
    """
    tree: list[tuple[int, float, int, int]] = []
    leaves = 0

    def grow(rows: np.ndarray, wanted: int) -> int:
        nonlocal leaves
        axis = int(np.argmax(np.var(rows, axis=0))) if len(rows) > 1 else 0
        values = np.unique(rows[:, axis]) if len(rows) else np.empty(0)
        if wanted < 2 or len(values) < 2:
            leaves += 1
            return -leaves
        middle = np.median(rows[:, axis])
        at = min(max(int(np.searchsorted(values, middle, side="right")) - 1, 0), len(values) - 2)
        here = len(tree)
        tree.append((axis, float(values[at]), 0, 0))
        low = rows[:, axis] <= values[at]
        share = min(max(round(wanted * float(np.mean(low))), 1), wanted - 1)
        tree[here] = (axis, float(values[at]), grow(rows[low], share), grow(rows[~low], wanted - share))
        return here

    grow(sample, n_blocks)
    return tree


def blocks_of(vectors: np.ndarray, tree: list[tuple[int, float, int, int]]) -> np.ndarray:
    """The leaf that each vector falls into."""
    out = np.zeros(len(vectors), dtype=np.int32)
    todo = [(0, np.arange(len(vectors)))] if tree else []
    while todo:
        node, rows = todo.pop()
        axis, threshold, left, right = tree[node]
        low = vectors[rows, axis] <= threshold
        for child, part in ((left, rows[low]), (right, rows[~low])):
            if child < 0:
                out[part] = -child - 1
            elif len(part):
                todo.append((child, part))
    return out


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, radius: np.ndarray, block_ids: np.ndarray,
                     block: np.ndarray, block_m: np.ndarray, k: int) -> pd.DataFrame:
    """For each vector the ``k`` nearest other points of a block within ``radius``, ties by id."""
    centre = block.mean(axis=0)
    other = block - centre
    norms = np.einsum("ij,ij->i", other, other)
    found = []
    for at in range(0, len(ids), step := max(1, CELLS // len(block_ids))):
        part = slice(at, at + step)
        own = vectors[part] - centre
        own_norms = np.einsum("ij,ij->i", own, own)
        rough = own_norms[:, None] + norms - 2 * own @ other.T
        rough[ids[part][:, None] == block_ids] = np.inf
        slack = 1e-12 * (own_norms + norms.max())  # of rounding in the rough distances
        most = radius[part] ** 2 * (1 + 1e-12)
        if len(block_ids) > k:
            most = np.minimum(most, np.partition(rough, k - 1, axis=1)[:, k - 1])
        i, j = np.nonzero((rough <= (most + 2 * slack)[:, None]) & (rough < np.inf))
        square = np.zeros(len(i))
        for axis in range(block.shape[1]):
            gap = vectors[part][i, axis] - block[j, axis]
            square += gap * gap
        dist = np.sqrt(square)
        order = np.lexsort((block_ids[j], dist, i))
        i, j, dist = i[order], j[order], dist[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append(pd.DataFrame({"id": ids[part][i[kept]], "nid": block_ids[j[kept]], "dist": dist[kept],
                                   "nm": block_m[j[kept]]}))
    return pd.concat(found) if found else pd.DataFrame({"id": [], "nid": [], "dist": [], "nm": []})


def exact_knn(points: DataFrame, k: int = 5, seed: int = 42, window: int = 1024) -> DataFrame:
    """k nearest other points of every distinct point, counting multiplicities.

    ``points``: ``id long, vec array<double>, m long`` (one row per distinct vector); ``window`` is
    about the number of points in a block.
    Returns ``id, neighbours array<struct<nid: long, dist: double, take: long>>`` where
    ``take`` copies of ``nid`` are used, and the takes (own copies first) sum to ``k`` when
    enough other points exist.
    """
    n_points = points.count()
    sample = points.select("vec").sample(min(1.0, SPLIT_SAMPLE / max(n_points, 1)), seed).toPandas()  # bounded
    tree = block_splits(_matrix(sample["vec"]), -(-n_points // window)) if len(sample) else []

    def place(batches):
        for batch in batches:
            yield batch.assign(block=blocks_of(_matrix(batch["vec"]), tree)) if len(batch) else batch.assign(block=0)

    placed = points.select("id", "vec", "m").mapInPandas(place, "id long, vec array<double>, m long, block int").persist()

    def own_block(group: pd.DataFrame) -> pd.DataFrame:
        ids, vectors, m = group["id"].to_numpy(), _matrix(group["vec"]), group["m"].to_numpy()
        near = nearest_in_block(ids, vectors, np.full(len(ids), np.inf), ids, vectors, m, k)
        near = near.assign(low=None, high=None)
        box = pd.DataFrame({"id": [None], "nid": None, "dist": None, "nm": None,
                            "low": [vectors.min(axis=0)], "high": [vectors.max(axis=0)]})
        return pd.concat([near.astype(object), box]).assign(block=group["block"].iloc[0])

    first = placed.groupBy("block").applyInPandas(
        own_block, f"{FOUND}, low array<double>, high array<double>, block int").persist()
    boxes = first.where("low IS NOT NULL").select("block", "low", "high").toPandas()  # one row per block
    numbers, low, high = boxes["block"].to_numpy(), _matrix(boxes["low"]), _matrix(boxes["high"])
    near = first.where("low IS NULL").select("id", "nid", "dist", "nm")
    need = F.greatest(F.lit(0), F.lit(k) - (F.col("m") - 1))
    # The k-th distinct point bounds the radius, as each stands for one copy at least.
    reach = near.groupBy("id").agg(F.when(F.count("*") >= k, F.max("dist")).otherwise(float("inf")).alias("radius"))
    asking = placed.where(need > 0).join(reach, "id", "left").select(
        "id", "vec", "block", F.coalesce("radius", F.lit(float("inf"))).alias("radius"))

    def within_reach(batches):
        for batch in batches:
            vectors, radius = _matrix(batch["vec"]), batch["radius"].to_numpy()
            rows, cols = [], []
            for b, (lo, hi) in enumerate(zip(low, high)):
                gap = np.maximum(np.maximum(lo - vectors, vectors - hi), 0)
                hit = np.nonzero((np.einsum("ij,ij->i", gap, gap) <= radius ** 2 * (1 + 1e-9))
                                 & (batch["block"].to_numpy() != numbers[b]))[0]
                rows.append(hit)
                cols.append(np.full(len(hit), numbers[b]))
            at = np.concatenate(rows)
            yield batch[["id", "vec", "radius"]].iloc[at].assign(block=np.concatenate(cols))

    visits = asking.mapInPandas(within_reach, "id long, vec array<double>, radius double, block int").persist()
    shares = visits.groupBy("block").agg(F.ceil(F.count("*") / MEETINGS).cast("int").alias("n_shares"))
    shares = F.broadcast(shares)  # one row per block
    visiting = visits.join(shares, "block").withColumn("share", F.pmod(F.xxhash64("id"), "n_shares").cast("int"))
    visited = placed.join(shares, "block").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)))

    def other_block(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"id": [], "nid": [], "dist": [], "nm": []})
        return nearest_in_block(asked["id"].to_numpy(), _matrix(asked["vec"]), asked["radius"].to_numpy(),
                                block["id"].to_numpy(), _matrix(block["vec"]), block["m"].to_numpy(), k)

    further = visiting.select("block", "share", "id", "vec", "radius").groupBy("block", "share").cogroup(
        visited.select("block", "share", "id", "vec", "m").groupBy("block", "share")).applyInPandas(other_block, FOUND)
    order = Window.partitionBy("id").orderBy("dist", "nid")  # at most k rows per block in reach
    before = F.coalesce(F.sum("nm").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = (near.unionByName(further).withColumn("_before", before)
              .join(placed.select("id", need.alias("_need")), "id").where("_before < _need")
              .withColumn("take", F.least(F.col("nm"), F.col("_need") - F.col("_before"))))
    per = chosen.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("dist", "nid", "take"))).alias("_nb"))
    found = placed.select("id").join(per, "id", "left").select("id", F.coalesce(
        F.transform("_nb", lambda s: F.struct(s["nid"].alias("nid"), s["dist"].alias("dist"), s["take"].alias("take"))),
        F.array().cast("array<struct<nid:bigint,dist:double,take:bigint>>")).alias("neighbours")).checkpoint()
    for table in (visits, first, placed):
        table.unpersist()
    return found


def smote(train: DataFrame, features: list[str], label: str = "burnout_target", k: int = 5,
          seed: int = 42) -> DataFrame:
    """All input rows (``synthetic`` false) plus synthetic minority rows up to the majority count.

    Output columns: ``synthetic boolean, <label> int, features array<double>``.
    """
    spark = train.sparkSession
    vec = F.array(*[F.col(c).cast("double") for c in features])
    rows = train.select(F.col(label).cast("int").alias(label), vec.alias("features"))
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}  # one row per class
    original = rows.select(F.lit(False).alias("synthetic"), label, "features")
    if len(counts) < 2:
        return original
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    n_min, n_syn = counts[minority], counts[majority] - counts[minority]
    if n_syn <= 0 or n_min == 0:
        return original
    points = (rows.filter(F.col(label) == minority)
              .groupBy("features").agg(F.count(F.lit(1)).alias("m"))
              .select(F.xxhash64(F.lit(seed), "features").alias("id"),
                      F.col("features").alias("vec"), "m")).persist()
    nbrs = exact_knn(points, k=k, seed=seed)
    # expand to k slots: own copies first, then neighbours in distance order
    slots = (points.join(nbrs, "id")
             .select("id", "vec", "m", F.flatten(F.array(
                 F.array_repeat(F.col("id"), F.least(F.col("m") - 1, F.lit(k)).cast("int")),
                 F.flatten(F.transform("neighbours", lambda s: F.array_repeat(s["nid"], s["take"].cast("int"))))
             )).alias("slots")))
    q, r = divmod(n_syn, n_min)
    bits = bucket_bits(points.count())
    ordered = exclusive_prefix_sum(points.withColumn("_b", hash_bucket(F.col("id"), bits)), [], "_b",
                                   ["id"], "m", "_start")
    per_point = ordered.select("id", (F.col("m") * q + F.least(F.col("m"), F.greatest(
        F.lit(0), F.lit(r) - F.col("_start")))).alias("n_new"))
    chunked = per_point.filter(F.col("n_new") > 0).select(
        "id", "n_new", F.explode(F.sequence(F.lit(0), ((F.col("n_new") - 1) / CHUNK).cast("long"))).alias("c"))
    draws = (chunked.repartition("id", "c")  # spreads the draws of a heavy point over tasks
             .select("id", F.explode(F.sequence(F.col("c") * CHUNK,
                                                F.least(F.col("n_new"), (F.col("c") + 1) * CHUNK) - 1))
                     .alias("j")))
    with_a = draws.join(slots, "id")
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.col("j")), F.size("slots"))
    t = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id"), F.col("j")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chosen = with_a.select("id", "vec", F.element_at("slots", (pick + 1).cast("int")).alias("nid"),
                           t.alias("t"))
    nvec = points.select(F.col("id").alias("nid"), F.col("vec").alias("nvec"))
    synth = chosen.join(nvec, "nid").select(
        F.lit(True).alias("synthetic"), F.lit(minority).cast("int").alias(label),
        F.zip_with("vec", "nvec", lambda a, b: a + F.col("t") * (b - a)).alias("features"))
    return original.unionByName(synth)
