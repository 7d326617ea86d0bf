"""Operators without SQL counterparts, checked against brute-force versions on small rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.functions import losses
from riskframe.operators import metrics
from riskframe.operators.oversample import block_splits, blocks_of, exact_knn, smote
from riskframe.operators.quantiles import approx_medians, exact_medians
from riskframe.operators.ranking import exclusive_prefix_sum, hash_bucket
from riskframe.operators.scale import fit_standard_scaler
from riskframe.operators.split import allocate, stratified_split


def _brute_auc(ys, ps):
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def _scored_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < 0.3 else 0
        # coarse scores so that many ties occur across classes
        p = round(min(1.0, max(0.0, rnd.gauss(0.6 if y else 0.4, 0.2))), 1)
        rows.append((i, y, p, int(p > 0.5), "a" if i % 3 else "b"))
    return rows


SCHEMA = "id long, y int, p double, prediction int, g string"


@pytest.mark.parametrize("rows_per_bucket", [100_000, 2])
def test_roc_auc_matches_pair_count(spark, rows_per_bucket):
    rows = _scored_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = metrics.roc_auc(df, "y", "p", rows_per_bucket=rows_per_bucket).first()
    assert got["auc"] == pytest.approx(_brute_auc([r[1] for r in rows], [r[2] for r in rows]), abs=1e-12)
    by_group = {r["g"]: r["auc"] for r in
                metrics.roc_auc(df, "y", "p", ["g"], rows_per_bucket=rows_per_bucket).collect()}
    for g in ("a", "b"):
        sub = [r for r in rows if r[4] == g]
        assert by_group[g] == pytest.approx(_brute_auc([r[1] for r in sub], [r[2] for r in sub]),
                                            abs=1e-12)


def test_roc_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 1, 0.2, 0, "a"), (2, 1, 0.9, 1, "a")], SCHEMA)
    assert metrics.roc_auc(df, "y", "p").first()["auc"] is None


def test_confusion_and_binary_metrics(spark):
    rows = _scored_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    tn = sum(1 for r in rows if r[1] == 0 and r[3] == 0)
    fp = sum(1 for r in rows if r[1] == 0 and r[3] == 1)
    fn = sum(1 for r in rows if r[1] == 1 and r[3] == 0)
    tp = sum(1 for r in rows if r[1] == 1 and r[3] == 1)
    got = metrics.binary_metrics(df).first()
    assert (got["tn"], got["fp"], got["fn"], got["tp"]) == (tn, fp, fn, tp)
    assert got["accuracy"] == pytest.approx((tn + tp) / len(rows))
    assert got["precision"] == pytest.approx(tp / (tp + fp))
    assert got["recall"] == pytest.approx(tp / (tp + fn))
    assert got["f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn))


def test_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(1, 0, 0.1, 0, "a"), (2, 0, 0.2, 0, "a")], SCHEMA)
    got = metrics.binary_metrics(df).first()
    assert (got["precision"], got["recall"], got["f1"], got["accuracy"]) == (0.0, 0.0, 0.0, 1.0)


def test_class_report_supports_and_averages(spark):
    rows = _scored_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    report = {r[0]: r for r in metrics.class_report(df).collect()}
    assert len(report) >= 2
    supports = [r for r in report.values() if r["support"] is not None]
    assert sum(r["support"] for r in supports if str(r[0]) in ("0", "1")) == len(rows)


def test_weighted_logloss_terms_are_derivatives(spark):
    xs = [-3.0, -0.5, 0.0, 0.7, 4.0]
    rows = [(x, y) for x in xs for y in (0, 1)]
    df = spark.createDataFrame(rows, "x double, y int")
    g, h = losses.weighted_logloss_terms(F.col("x"), F.col("y"), pos_weight=2.0)
    got = df.select("x", "y", g.alias("g"), h.alias("h")).collect()

    def loss(x, y):
        q = 1 / (1 + math.exp(-x))
        return -(2.0 * y * math.log(q) + (1 - y) * math.log(1 - q))

    def grad(x, y, eps=1e-6):
        return (loss(x + eps, y) - loss(x - eps, y)) / (2 * eps)

    for r in got:
        num_g = grad(r["x"], r["y"])
        num_h = (grad(r["x"] + 1e-3, r["y"]) - grad(r["x"] - 1e-3, r["y"])) / 2e-3
        assert r["g"] == pytest.approx(num_g, rel=1e-5, abs=1e-7)
        assert r["h"] == pytest.approx(num_h, rel=1e-3, abs=1e-5)


def test_published_focal_gradient_matches_finite_difference(spark):
    a, gamma = 0.25, 2.0
    rows = [(x, y) for x in (-2.0, -0.3, 0.4, 1.5) for y in (0, 1)]
    df = spark.createDataFrame(rows, "x double, y int")
    g, _ = losses.published_focal_terms(F.col("x"), F.col("y"), a, gamma)

    def fl(x, y):
        q = 1 / (1 + math.exp(-x))
        pt, at = (q, a) if y == 1 else (1 - q, 1 - a)
        return -at * (1 - pt) ** gamma * math.log(pt)

    for r in df.select("x", "y", g.alias("g")).collect():
        num = (fl(r["x"] + 1e-6, r["y"]) - fl(r["x"] - 1e-6, r["y"])) / 2e-6
        assert r["g"] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_focal_terms_null_where_log_of_zero(spark):
    df = spark.createDataFrame([(-800.0, 1), (800.0, 0), (0.0, 1)], "x double, y int")
    g, h = losses.focal_terms(F.col("x"), F.col("y"))
    got = df.select(g.alias("g"), h.alias("h")).collect()
    assert got[0]["g"] is None and got[1]["g"] is None
    assert got[2]["g"] is not None and not math.isnan(got[2]["g"])


def test_exclusive_prefix_sum_matches_running_sum(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b"]), rnd.randint(1, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, part string, w long")
    hashed = df.withColumn("h", F.xxhash64("id")).withColumn("b", hash_bucket(F.col("h"), 4))
    got = {r["id"]: (r["h"], r["s"]) for r in
           exclusive_prefix_sum(hashed, ["part"], "b", ["h"], "w", "s").collect()}
    for part in ("a", "b"):
        ordered = sorted((got[i][0], i, w) for i, p, w in rows if p == part)
        run = 0
        for _, i, w in ordered:
            assert got[i][1] == run
            run += w


def test_exact_medians_match_numpy(spark):
    rnd = random.Random(5)
    rows = [("g1", float(rnd.randint(0, 50))) for _ in range(501)]
    rows += [("g2", float(v)) for v in (1, 2, 3, 4)] + [("g2", None)]
    rows += [("hot", 7.0)] * 300 + [("hot", 1.0), ("hot", 100.0)]
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r["g"]: (r["median"], r["n"]) for r in exact_medians(df, ["g"], buckets=4, direct_limit=8).collect()}
    for g in ("g1", "g2", "hot"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (pytest.approx(float(np.median(vals))), len(vals))
    approx = {r["g"]: r["n_values"] for r in approx_medians(df, ["g"]).collect()}
    assert approx["g2"] == 4


def test_standard_scaler_population_moments(spark):
    vals = [1.0, 2.0, 4.0, 8.0, None]
    df = spark.createDataFrame([(v, 3.0) for v in vals], "a double, c double")
    sc = fit_standard_scaler(df, ["a", "c"])
    present = [v for v in vals if v is not None]
    assert sc.means["a"] == pytest.approx(np.mean(present))
    assert sc.stds["a"] == pytest.approx(np.std(present))
    out = sc.transform(df).collect()
    assert out[0]["a"] == pytest.approx((1.0 - np.mean(present)) / np.std(present))
    assert out[4]["a"] is None
    assert out[0]["c"] is None  # zero deviation


def test_stratified_split_sizes_and_determinism(spark):
    rows = [("s1", i, 1 if i % 5 == 0 else 0, float(i)) for i in range(997)]
    rows += [("s2", 1, 1, 9.0)] * 40  # one key held by many copies
    df = spark.createDataFrame(rows, "source string, row_key long, burnout_target int, x double")
    out = stratified_split(df, 0.15, 0.15, seed=42, key_cols=("source", "row_key"))
    got = out.groupBy("burnout_target", "split").count().collect()
    counts = {(r[0], r[1]): r[2] for r in got}
    classes = {c: sum(1 for r in rows if r[2] == c) for c in (0, 1)}
    cuts = allocate(classes, 0.15, 0.15)
    for c, (nt, nv, ntr) in cuts.items():
        assert (counts.get((c, "test"), 0), counts.get((c, "validation"), 0),
                counts.get((c, "train"), 0)) == (nt, nv, ntr)
    assert out.count() == len(rows)
    again = stratified_split(df.repartition(3), 0.15, 0.15, seed=42, key_cols=("source", "row_key"))
    a = sorted(tuple(r) for r in out.filter("source = 's1'").collect())
    b = sorted(tuple(r) for r in again.filter("source = 's1'").collect())
    assert a == b


def test_exact_knn_matches_brute_force(spark):
    rnd = np.random.default_rng(11)
    pts = rnd.normal(size=(120, 3)).round(2)
    pts[5] = pts[6]  # identical vectors would be one point with a multiplicity
    uniq = {tuple(p): i for i, p in enumerate(pts)}
    rows = [(int(i), [float(v) for v in p], 1) for p, i in uniq.items()]
    df = spark.createDataFrame(rows, "id long, vec array<double>, m long")
    got = {r["id"]: r["neighbours"] for r in exact_knn(df, k=5, window=2).collect()}
    vecs = {i: np.array(v) for i, v, _ in rows}
    for i, v in vecs.items():
        d = sorted(float(np.linalg.norm(v - w)) for j, w in vecs.items() if j != i)[:5]
        mine = sorted(s["dist"] for s in got[i] for _ in range(s["take"]))
        assert mine == pytest.approx(d, abs=1e-9)


def test_split_moves_only_rows_near_a_cut(spark):
    df = spark.range(0, 40_000, 1, 4).select(F.lit("s").alias("dataset_source"), F.col("id").alias("source_row_id"),
                                    (F.col("id") % 3 == 0).cast("int").alias("burnout_target"), F.rand(1).alias("x"))
    out = stratified_split(df)
    order = F.xxhash64(F.lit(42), "dataset_source", "source_row_id")
    spans = {(r[0], r[1]): (r[2], r[3], r[4]) for r in out.groupBy("burnout_target", "split").agg(
        F.min(order), F.max(order), F.count("*")).collect()}
    for c in (0, 1):
        assert spans[c, "test"][1] < spans[c, "validation"][0] and spans[c, "validation"][1] < spans[c, "train"][0]
    assert sum(spans[c, "test"][2] for c in (0, 1)) == 6000
    stayed = out.where(F.spark_partition_id() == F.floor(F.col("source_row_id") / 10_000)).count()
    assert stayed > 39_000


def test_split_keeps_rows_that_share_a_key(spark):
    df = spark.range(500).select(F.lit("s").alias("dataset_source"), F.lit(1).cast("long").alias("source_row_id"),
                                 F.lit(1).alias("burnout_target"), F.col("id").cast("double").alias("x"))
    out = stratified_split(df)
    assert out.select("x").distinct().count() == 500
    assert {r[0]: r[1] for r in out.groupBy("split").count().collect()} == {"test": 75, "validation": 75, "train": 350}


def test_near_points_share_blocks_of_even_size():
    rnd = np.random.default_rng(7)
    groups = np.repeat([[1.0, 0.0], [0.0, 1.0]], [3000, 1000], axis=0)  # as of two sources
    points = np.hstack([rnd.normal(size=(4000, 3)), groups])
    blocks = blocks_of(points, block_splits(points[::4], 40))
    sizes = np.bincount(blocks)
    assert len(sizes) == 40 and sizes.max() < 400
    spread = np.mean([points[blocks == b, :3].var(axis=0).sum() for b in range(40)])
    assert spread < 0.5 * points[:, :3].var(axis=0).sum()


def test_knn_counts_copies_of_far_points(spark):
    rows = [(i, [float(i), 0.0], 1 + i % 3) for i in range(30)] + [(99, [1000.0, 1.0], 2)]
    df = spark.createDataFrame(rows, "id long, vec array<double>, m long")
    got = {r["id"]: [(s["nid"], s["take"]) for s in r["neighbours"]] for r in exact_knn(df, k=4, window=4).collect()}
    assert got[99] == [(29, 3)]  # one copy of its own, then three of the nearest
    assert got[10] == [(9, 1), (11, 2)]


def test_smote_counts_and_segments(spark):
    rnd = np.random.default_rng(2)
    maj = [(0, float(a), float(b)) for a, b in rnd.normal(size=(60, 2))]
    mino = [(1, float(a), float(b)) for a, b in rnd.normal(3, 1, size=(12, 2))]
    mino += [mino[0]] * 3  # copies of one minority row
    df = spark.createDataFrame(maj + mino, "burnout_target int, f1 double, f2 double")
    out = smote(df, ["f1", "f2"], "burnout_target", k=3, seed=42)
    counts = {(r[0], r[1]): r[2] for r in out.groupBy("synthetic", "burnout_target").count().collect()}
    assert counts[(False, 0)] == 60 and counts[(False, 1)] == 15
    assert counts[(True, 1)] == 45
    minority = np.array([[a, b] for _, a, b in mino])
    for r in out.filter("synthetic").collect():
        x = np.array(r["features"])
        # every synthetic row lies on a segment between two minority rows
        ok = any(abs((b - a)[0] * (x - a)[1] - (b - a)[1] * (x - a)[0]) <= 1e-9
                 and -1e-9 <= np.dot(x - a, b - a) <= np.dot(b - a, b - a) + 1e-9
                 for a in minority for b in minority)
        assert ok
    again = smote(df.repartition(4), ["f1", "f2"], "burnout_target", k=3, seed=42)
    key = lambda rows: sorted(tuple(r["features"]) for r in rows)
    assert key(out.filter("synthetic").collect()) == key(again.filter("synthetic").collect())


def test_training_partitions_bounds():
    from riskframe.plans.training import training_partitions

    assert training_partitions(10_000) == 1  # small inputs stay in one task
    assert training_partitions(560_000) == 11  # at least 50,000 rows each
    assert training_partitions(5_000_000_000) == 5_000  # never above a million rows each
