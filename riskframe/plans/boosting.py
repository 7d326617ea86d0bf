"""Gradient boosting that minimises a given loss, can stop early and can go on from a fitted model.

``GBTClassifier`` has one loss, a fixed number of rounds and several Spark jobs for each of them.  Here every round
adds one tree fitted to the Newton steps of the rows, weighted by their curvature, so that a leaf holds the sum of
gradients over the sum of curvatures, and takes one job (see ``growth``).  The rows with their scores so far are
persisted and checkpointed now and then.  The result is an ordinary ``GBTClassificationModel``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.cells import N_ROWS
from riskframe.plans.growth import Block, Tree, blocks_of, cuts_of, model_of
from riskframe.session import checkpoint_root
from riskframe.sources.registry import TARGET

LARGEST_STEP = 4.0
LEAST_CURVATURE = 1e-6
ADDED_ROUNDS = 8  # rounds after which new scores are kept with the rows
CHECKPOINT_ROUNDS = 40
LEAST_TASKS = 4  # of a pass, whatever the number of rows
HELD_OUT = "held_out"


@dataclass(frozen=True)
class Loss:
    """A loss of the probability ``r`` that a row gives its own class.

    ``value``, ``slope`` and ``curvature`` take ``r``, as a column or as an array.  Slope and curvature are
    derivatives by the log-odds of the row's own class.
    """

    positive: float
    negative: float
    value: Callable[[Column | np.ndarray], Column | np.ndarray]
    slope: Callable[[Column | np.ndarray], Column | np.ndarray]
    curvature: Callable[[Column | np.ndarray], Column | np.ndarray]

    def weight(self, label: Column) -> Column:
        return F.when(label == 1, F.lit(self.positive)).otherwise(F.lit(self.negative))


def _log(r: Column | np.ndarray) -> Column | np.ndarray:
    return np.log(r) if isinstance(r, np.ndarray) else F.log(r)


def weighted_loss(positive: float = 2.0) -> Loss:
    """Log loss with another weight for class 1."""
    return Loss(positive, 1.0, lambda r: -_log(r), lambda r: r - 1, lambda r: r * (1 - r))


def focal_loss(alpha: float = 0.25) -> Loss:
    """``-(1 - r)^2 ln r``, weighted by ``alpha`` for class 1 and the rest for class 0."""
    return Loss(
        alpha, 1 - alpha, lambda r: -(1 - r) * (1 - r) * _log(r),
        lambda r: (1 - r) * (1 - r) * (2 * r * _log(r) - (1 - r)),
        lambda r: r * (1 - r) * (1 - r) * ((1 - r) * (5 + 2 * _log(r)) - 4 * r * _log(r)))


def own_class_probability(margin: Column, label: Column) -> Column:
    """The probability of the row's own class at the log-odds ``margin`` of class 1, away from 0 and 1."""
    r = 1 / (1 + F.exp(F.when(label == 1, -margin).otherwise(margin)))
    return F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), r))


@dataclass
class Boosted:
    """The fitted model and, per round, the loss over the training rows and the log loss over held-out rows."""

    model: GBTClassificationModel
    losses: list[float]
    held_out: list[float | None]
    best: int

    @property
    def rounds_run(self) -> int:
        return len(self.losses)


def assembled(spark: SparkSession, trees: list[DecisionTreeRegressionModel], weights: list[float],
              label: str = TARGET) -> GBTClassificationModel:
    """A boosted model of fitted trees and their weights."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    array = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    shares = gateway.new_array(jvm.double, len(trees))
    for k, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
        array[k], shares[k] = tree._java_obj, float(weight)
    java = jvm.org.apache.spark.ml.classification.GBTClassificationModel
    uid = jvm.org.apache.spark.ml.util.Identifiable.randomUID("GBTClassifier")
    model = java(uid, array, shares)
    model.set(model.getParam("labelCol"), label)
    return GBTClassificationModel(model)


def first_rounds(spark: SparkSession, model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after its first ``rounds`` rounds."""
    return assembled(spark, model.trees[:rounds], model.treeWeights[:rounds], model.getLabelCol())


def _own_class_probabilities(margin: np.ndarray, positive: np.ndarray) -> np.ndarray:
    return np.clip(1 / (1 + np.exp(np.minimum(np.where(positive, -margin, margin), 700))), 1e-15, 1 - 1e-15)


def _added(trees: list[Tree], rate: float) -> Callable[[Block], Block]:
    """Adds the values of complete trees to the scores of a block."""
    return lambda b: replace(b, margin=b.margin + rate * sum(t.value[t.nodes(b.places)] for t in trees)) if trees else b


def _pass(loss: Loss, added: Callable[[Block], Block], growing: list[Tree], share: float, seed: int, bins: int):
    """One task's part of a pass: loss sums and row counts (training, held out), and the sums that each tree needs."""
    def run(blocks: Iterator[Block]) -> Iterator[tuple[np.ndarray, list]]:
        losses, found = np.zeros((2, 2)), [None] * len(growing)
        for b in map(added, blocks):
            r = _own_class_probabilities(b.margin, b.positive)
            if b.held_out:
                losses[1] += (b.n_rows * -np.log(r)).sum(), b.n_rows.sum()
                continue
            weight = b.n_rows * np.where(b.positive, loss.positive, loss.negative)
            losses[0] += (weight * loss.value(r)).sum(), b.n_rows.sum()
            curvature = np.maximum(loss.curvature(r), LEAST_CURVATURE)
            step = np.minimum(LARGEST_STEP, -loss.slope(r) / curvature)
            steps = weight * curvature * np.array([np.where(b.positive, step, -step), np.ones(len(r))])
            for k, tree in enumerate(growing):
                drawn = np.random.default_rng((seed, tree.number, *b.key)).random(len(r)) < share
                sums = tree.measure(b.places, steps * drawn, bins)
                found[k] = sums if found[k] is None else [x + y for x, y in zip(found[k], sums)]
        yield losses, [s and (s[0], s[1].astype(np.float32)) for s in found]
    return run


def boost(rows: DataFrame, loss: Loss, params: dict, patience: int | None = None,
          start: GBTClassificationModel | None = None, label: str = TARGET) -> Boosted:
    """Boost on the rows that are not ``held_out``.

    ``rows`` has ``features``, the label and the boolean ``held_out``, and may count equal rows in ``n_rows``.  ``params`` are those of a boosted-tree
    profile.  With ``patience``, rounds stop once the log loss over held-out rows has not improved for so many
    rounds, and the model keeps the rounds up to the best; without it, all rounds are kept.  ``start`` is a model
    to go on from.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)  # names the folder for checkpoints where the session has none yet
    rate, depth, seed, bins = params.get("stepSize", 0.1), params.get("maxDepth", 5), params.get("seed", 0), params.get("maxBins", 32)
    part = params.get("featureSubsetStrategy", "all")
    part = 1.0 if part in ("all", "auto") else float(part)
    margin = F.lit(0.0)
    if start is not None:
        rows, margin = start.transform(rows), 2 * vector_to_array("rawPrediction")[1]
    count = F.col(N_ROWS) if N_ROWS in rows.columns else F.lit(1)
    if rows.rdd.getNumPartitions() < LEAST_TASKS:
        rows = rows.repartition(LEAST_TASKS)
    cuts = cuts_of(rows.where(~F.col(HELD_OUT)), bins)
    state = blocks_of(rows.select("features", (F.col(label) == 1).alias("positive"), count.cast("double").alias("n_rows"),
                                  HELD_OUT, margin.alias("margin")), cuts).persist()
    trees: list[Tree] = []
    growing: list[Tree] = []
    out, started, kept, before = Boosted(None, [], [], -1), 0, 0, None
    while True:
        if started < params["maxIter"]:
            growing.append(Tree(started, depth))
            started += 1
        found = state.mapPartitions(_pass(loss, _added(trees[kept:], rate), growing, params.get("subsamplingRate", 1.0), seed, bins)).collect()
        if before is not None:
            before.unpersist()
            before = None
        if trees:
            (total, n), (held, n_held) = sum(f[0] for f in found)
            out.losses.append(float(total / n) if n else None)
            out.held_out.append(float(held / n_held) if n_held else None)
            k = len(trees) - 1
            if patience is not None:
                if out.best < 0 or out.held_out[k] < out.held_out[out.best]:
                    out.best = k
                elif k - out.best >= patience:
                    break
            if len(trees) == params["maxIter"]:
                break
        for k, tree in enumerate(growing):
            sums = [f[1][k] for f in found if f[1][k] is not None]
            if not sums:  # no training rows
                tree.level += 1
            else:
                tree.grow(sum(s[0] for s in sums), sum(s[1].astype(float) for s in sums), part,
                          np.random.default_rng((seed, tree.number, tree.level)))
        if growing[0].level == depth:
            trees.append(growing.pop(0))
        if len(trees) - kept == ADDED_ROUNDS:
            before, state = state, state.map(_added(trees[kept:], rate)).persist()
            kept = len(trees)
            if kept % CHECKPOINT_ROUNDS == 0:
                state.checkpoint()
    state.unpersist()
    # The model's probability is that of twice its summed scores.
    out.model = model_of(spark, trees[:out.best + 1] if patience is not None else trees, rate / 2, cuts, label)
    if start is not None:
        out.model = assembled(spark, [*start.trees, *out.model.trees], [*start.treeWeights, *out.model.treeWeights], label)
    return out
