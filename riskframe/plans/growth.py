"""Regression trees of a boosted model, grown level by level from sums over all rows.

The next level of a tree needs sums over the rows of every task.  A pass over the rows therefore serves one level
of several trees: each tree is a level behind the one before it, and every pass completes one.  Its leaves are
measured with all trees before it in the scores; only its upper comparisons were chosen some rounds earlier.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import fresh_dir

LEAST_GAIN = 1e-6  # of a node's own score; less is rounding
_NODES = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
          "rawCount long, gain double, leftChild int, rightChild int, split struct<featureIndex int, "
          "leftCategoriesOrThreshold array<double>, numCategories int>>")


@dataclass
class Block:
    """Some rows: the places of their values between the cuts (features by rows), and their scores so far."""

    key: tuple[int, int]
    places: np.ndarray
    positive: np.ndarray
    n_rows: np.ndarray
    held_out: bool
    margin: np.ndarray


def cuts_of(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Per feature, the halves between up to ``bins`` levels: all values if they are so few, else quantiles of them."""
    values = rows.select(F.posexplode(vector_to_array("features")).alias("feature", "value")).distinct()
    shares = [i / (bins - 1) for i in range(bins)]
    levels = values.where(~F.isnan("value")).groupBy("feature").agg(
        F.percentile_approx("value", shares, 100 * bins).alias("levels")).collect()  # a row per feature
    found = {r["feature"]: np.unique(r["levels"]) for r in levels}
    return [(x[:-1] + x[1:]) / 2 for x in (found.get(i, np.zeros(1)) for i in range(max(found, default=-1) + 1))]


def blocks_of(rows: DataFrame, cuts: list[np.ndarray]) -> RDD:
    """``features``, ``positive``, ``n_rows``, ``held_out`` and ``margin`` as blocks, a few for every task."""
    kind = np.uint8 if max(map(len, cuts), default=0) < 256 else np.int32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for k, batch in enumerate(batches):
            positive, n_rows, held, margin = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            values = batch.column(0).flatten().to_numpy().reshape(len(held), len(cuts))
            places = np.array([np.searchsorted(c, v) for c, v in zip(cuts, values.T)], kind)
            blocks = [Block((part, k), places[:, at], positive[at], n_rows[at], side, margin[at])
                      for side, at in ((False, ~held), (True, held)) if at.any()]
            yield pa.RecordBatch.from_arrays([pa.array(map(pickle.dumps, blocks), pa.binary())], ["block"])

    columns = rows.select(vector_to_array("features"), "positive", "n_rows", "held_out", "margin")
    return columns.mapInArrow(run, "block binary").rdd.map(lambda row: pickle.loads(row[0]))


class Tree:
    """A tree of comparisons; the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, number: int, depth: int):
        size = 2 ** (depth + 1) - 1
        self.number, self.depth, self.level = number, depth, 0
        self.feature, self.cut = np.full(size, -1, np.int16), np.zeros(size, np.int16)
        self.value, self.gain, self.weight = np.zeros((3, size))
        self.open = np.zeros(1, np.int64)  # nodes of the lowest level

    def nodes(self, places: np.ndarray) -> np.ndarray:
        """The lowest node that every row reaches."""
        at, rows = np.zeros(places.shape[1], np.int64), np.arange(places.shape[1])
        for _ in range(self.level):
            feature = self.feature[at]
            at = np.where(feature < 0, at, 2 * at + 1 + (places[feature, rows] > self.cut[at]))
        return at

    def measure(self, places: np.ndarray, steps: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
        """Sums of ``steps`` (two rows: pushes and weights) by node, and by feature, open node and place."""
        at = self.nodes(places)
        leaves = np.array([np.bincount(at, s, len(self.feature)) for s in steps])
        slot = np.full(len(self.feature), -1)
        slot[self.open] = np.arange(len(self.open))
        kept = np.flatnonzero(slot[at] >= 0)
        first, inner, size = slot[at[kept]] * bins, steps[:, kept], len(self.open) * bins
        sums = np.array([[np.bincount(first + p, s, size) for p in places[:, kept]] for s in inner])
        return leaves, sums.reshape(2, len(places), len(self.open), bins)

    def grow(self, leaves: np.ndarray, sums: np.ndarray, share: float, rng: np.random.Generator) -> None:
        """Split the open nodes where that gains most, each by a random ``share`` of the features."""
        reached = leaves[1] > 0
        self.value[reached], self.weight[reached] = leaves[0][reached] / leaves[1][reached], leaves[1][reached]
        left = sums.cumsum(-1)[..., :-1]
        right = sums[..., ::-1].cumsum(-1)[..., ::-1][..., 1:]
        n_features, n_open, cuts = left.shape[1:]
        self.level += 1
        if not (n_features and n_open and cuts):
            self.open = self.open[:0]
            return
        whole = _score(sums[:, 0].sum(-1))
        gain = _score(left) + _score(right) - whole[:, None]
        drawn = rng.random((n_features, n_open)).argsort(0).argsort(0) < np.ceil(share * n_features)
        gain[~drawn[..., None] | (left[1] <= 0) | (right[1] <= 0)] = 0
        flat = gain.transpose(1, 0, 2).reshape(n_open, -1)
        best = flat.argmax(1)
        most = flat[np.arange(n_open), best]
        split = np.flatnonzero(most > LEAST_GAIN * whole)
        nodes, (feature, cut) = self.open[split], np.divmod(best[split], cuts)
        self.feature[nodes], self.cut[nodes], self.gain[nodes] = feature, cut, most[split]
        for child, part in ((2 * nodes + 1, left), (2 * nodes + 2, right)):
            push, weight = part[:, feature, split, cut]
            self.value[child], self.weight[child] = push / weight, weight
        self.open = np.concatenate([2 * nodes + 1, 2 * nodes + 2])

    def rows(self, number: int, cuts: list[np.ndarray]) -> list[tuple]:
        """The tree as node rows of a saved model, parents first."""
        inner = self.feature >= 0
        there = np.zeros(len(inner), bool)
        there[0] = True
        there[2 * np.flatnonzero(inner) + 1] = there[2 * np.flatnonzero(inner) + 2] = True
        place, out = np.cumsum(there) - 1, []
        for i in np.flatnonzero(there).tolist():
            weight, value = float(self.weight[i]), float(self.value[i])
            gain, below, split = -1.0, (-1, -1), (-1, [], -1)
            if inner[i]:
                gain, below = float(self.gain[i]) / weight, (int(place[2 * i + 1]), int(place[2 * i + 2]))
                split = (int(self.feature[i]), [float(cuts[self.feature[i]][self.cut[i]])], -1)
            spread = max(gain, 0.0)
            stats = [weight, weight * value, weight * (value * value + spread)]
            out.append((number, (int(place[i]), value, spread, stats, int(weight), gain, *below, split)))
        return out


def _score(sums: np.ndarray) -> np.ndarray:
    return np.divide(sums[0] ** 2, sums[1], out=np.zeros(sums.shape[1:]), where=sums[1] > 0)


def model_of(spark: SparkSession, trees: list[Tree], weight: float, cuts: list[np.ndarray], label: str) -> GBTClassificationModel:
    """The trees as a model of Spark, read from a folder in the form in which Spark saves one."""
    def about(kind: str, uid: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                           "paramMap": {"labelCol": label}, "defaultParamMap": {"impurity": "variance"}, **more})

    path = fresh_dir(spark, "grown_models")
    nodes = [row for k, tree in enumerate(trees) for row in tree.rows(k, cuts)]
    spark.createDataFrame(nodes, _NODES, verifySchema=False).write.parquet(f"{path}/data")
    kinds = [(k, about("regression.DecisionTreeRegressionModel", f"dtr_{k}", numFeatures=len(cuts)), weight) for k in range(len(trees))]
    spark.createDataFrame(kinds, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    whole = about("classification.GBTClassificationModel", "GBTClassifier", numFeatures=len(cuts), numTrees=len(trees))
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return GBTClassificationModel.read().session(spark).load(path)
