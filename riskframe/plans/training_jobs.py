"""Ready-to-run training, evaluation and scoring jobs: each takes ``(spark, data_root)``.

All of them share one ``TrainingRun`` per data folder, so a model fitted by one job is reused
by the next (and a rerun after a stop resumes from the last finished stage).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scoring import advice_codes, factor_flags, label_text, risk_tier
from riskframe.operators import ensemble as ens
from riskframe.operators.cells import N_ROWS, weighted_cells
from riskframe.operators.metrics import evaluation_row, roc_auc
from riskframe.operators.oversample import smote
from riskframe.operators.requests import aligned_vector, domain_check, rejected_requests
from riskframe.plans.boosting import HELD_OUT, boost, focal_loss, weighted_loss
from riskframe.plans.rounds import RoundScores, logloss_curve
from riskframe.plans.training import (
    MEMBERS,
    POSITIVE_WEIGHT,
    PROFILES,
    LeakFreeRun,
    SavedEnsemble,
    SavedModel,
    TrainingRun,
    fit_gbt,
    member_probabilities,
    probability_col,
    sized_for_training,
    vectorized,
)
from riskframe.session import fresh_dir, path_exists
from riskframe.sources.ingest import read_table
from riskframe.sources.registry import FEATURES, KEY_COL, SOURCE_COL, TARGET

METRIC_COLUMNS = ["n_rows", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "auc"]


def _run(spark: SparkSession, data_root: str, **kw) -> TrainingRun:
    return TrainingRun(spark, data_root, **kw)


# --- single model -----------------------------------------------------------------------
def smote_oversample_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Training rows plus synthetic minority rows up to the majority count."""
    return _run(spark, data_root).rebalanced().select("synthetic", TARGET, "features")


def train_single_model_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Whole training job; returns validation and test metrics of the fitted model."""
    from riskframe.plans.jobs import _matrix

    run = _run(spark, data_root)
    run.null_profile_before()
    _matrix(spark, data_root)
    saved = run.fitted("single")
    run.loss_history("single", saved)
    return run.evaluation(saved, ("validation", "test"))


def evaluate_model_job(spark: SparkSession, data_root: str) -> DataFrame:
    run = _run(spark, data_root)
    scored = run.fitted("single").score(run.part("test"))
    return scored.select(SOURCE_COL, KEY_COL, TARGET, "probability", "prediction")


def score_batch_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Score every feature row with the saved single model; ``ModelMissingError`` without one."""
    run = _run(spark, data_root)
    return score_with_saved_model(spark, run.model_path("single"), run.features())


def score_with_saved_model(spark: SparkSession, model_dir: str, features: DataFrame) -> DataFrame:
    """Score feature rows with a saved model; never fits one (``ModelMissingError`` without it)."""
    return SavedModel.load(spark, model_dir).score(features).select(
        SOURCE_COL, KEY_COL, "probability", "prediction")


def persist_and_reload_model_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Save the model to a new folder, load it back and score the test rows with both."""
    run = _run(spark, data_root)
    saved = run.fitted("single")
    path = fresh_dir(spark, "saved_models")
    saved.save(spark, path)
    saved.save(spark, path)  # saving over an existing folder replaces it
    loaded = SavedModel.load(spark.newSession(), path)
    if loaded.feature_names != saved.feature_names:
        raise AssertionError("reloaded model lost the trained feature order")
    # both models score the same rows in one pass, so rows pair up without a join
    rows = saved.prepare(run.part("test"))
    for tag, model in (("saved", saved.model), ("loaded", loaded.model)):
        rows = model.copy().setProbabilityCol(f"_prob_{tag}").setRawPredictionCol(f"_raw_{tag}") \
            .setPredictionCol(f"_pred_{tag}").transform(rows)
    return rows.select(SOURCE_COL, KEY_COL,
                       vector_to_array("_prob_saved")[1].alias("probability_saved"),
                       vector_to_array("_prob_loaded")[1].alias("probability_loaded"))


def feature_importance_job(spark: SparkSession, data_root: str) -> DataFrame:
    run = _run(spark, data_root)
    rows = []
    for profile, saved in run.fitted_members(("single", *MEMBERS)).items():
        imp = saved.model.featureImportances.toArray().tolist()
        rows += [(profile, name, float(v)) for name, v in zip(saved.feature_names, imp)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def _boosting_rows(run: TrainingRun, held_out: str | None = None) -> DataFrame:
    """Weighted cells of the rebalanced training rows, followed by a part held out from boosting.

    Equal rows of that part are one weighted row.
    """
    train = run.training_cells(PROFILES["single"].get("maxBins", 32)).withColumn(HELD_OUT, F.lit(False))
    if held_out is None:
        return train
    values = F.array(*[F.col(c).cast("double") for c in run.feature_names()])
    rows = run.part(held_out).groupBy(TARGET, values.alias("features")).agg(F.count("*").alias(N_ROWS))
    return train.unionByName(sized_for_training(rows.select(
        TARGET, array_to_vector("features").alias("features"), N_ROWS, F.lit(True).alias(HELD_OUT)), rows.count()))


def early_stopped_training_job(spark: SparkSession, data_root: str, patience: int = 50) -> DataFrame:
    """Boost until the validation loss has not improved for ``patience`` rounds; keep the best round."""
    run = _run(spark, data_root)
    found = boost(_boosting_rows(run, "validation"), weighted_loss(POSITIVE_WEIGHT), PROFILES["single"], patience)
    saved = SavedModel(found.model, run.metadata({"profile": "early_stopped", "rounds_run": found.rounds_run}))
    saved.save(spark, run.model_path("early_stopped", params=PROFILES["single"]))
    return run.evaluation(saved, ("test",)).select(
        F.lit(found.rounds_run).alias("rounds_run"), F.lit(found.best).alias("best_iter"),
        F.lit(found.held_out[found.best]).alias("best_logloss"), *METRIC_COLUMNS)


def train_imbalance_losses_job(spark: SparkSession, data_root: str) -> DataFrame:
    """One model trained on the weighted log loss and one on the focal loss, measured on test rows."""
    run = _run(spark, data_root)
    losses = {"weighted": weighted_loss(), "focal": focal_loss()}
    rows = _boosting_rows(run).persist()

    def fit(name: str) -> DataFrame:
        found = boost(rows, losses[name], PROFILES["single"])
        saved = SavedModel(found.model, run.metadata({"profile": name}))
        saved.save(spark, run.model_path(f"{name}_loss", params=PROFILES["single"]))
        return run.evaluation(saved, ("test",)).select(
            F.lit(name).alias("loss"), F.lit(found.losses[0]).alias("loss_first"),
            F.lit(found.losses[-1]).alias("loss_last"), *METRIC_COLUMNS)

    with ThreadPoolExecutor(len(losses)) as pool:
        weighted, focal = pool.map(fit, losses)
    rows.unpersist()
    return weighted.unionByName(focal)


def train_scaled_monolith_job(spark: SparkSession, data_root: str) -> DataFrame:
    """80/20 split, standardised features, one boosted model, test metrics."""
    run = _run(spark, data_root, test=0.2, validation=0.0, scale=True)
    saved = run.fitted("single")
    return run.evaluation(saved, ("test",))


def cross_validated_tuning_job(spark: SparkSession, data_root: str, folds: int = 3,
                               rounds: int | None = None) -> DataFrame:
    """Grid search with k-fold cross-validation over depth and learning rate.

    Training rows are dealt to folds by a seeded hash of their key, so copies stay together.  Each
    fold's training rows are rebalanced on their own: no synthetic row has a parent in the fold that
    it is measured on.  The score is the mean exact AUC.  Every fit has ``rounds`` rounds, by default as
    many as the single model, since few rounds favour large learning rates.
    """
    rounds = PROFILES["single"]["maxIter"] if rounds is None else rounds
    run = _run(spark, data_root)
    names = run.feature_names()
    grid = [dict(maxDepth=d, stepSize=s) for d in (4, 6) for s in (0.05, 0.1)]
    rows = run.part("train").withColumn("fold", F.pmod(F.xxhash64(F.lit(run.seed), KEY_COL), F.lit(folds)))
    parts = []
    for fold in range(folds):
        balanced = smote(rows.filter(F.col("fold") != fold), names, TARGET, seed=run.seed).select(
            TARGET, "features")
        path = run.path(f"folds_{run.tag()}/{fold}-of-{folds}")
        balanced.write.mode("overwrite").parquet(path)
        balanced = weighted_cells(spark.read.parquet(path), TARGET, len(names), bins=32).persist()
        held_out = vectorized(rows.filter(F.col("fold") == fold), names).select(TARGET, "features")
        parts.append((sized_for_training(balanced, balanced.count()).persist(), held_out.persist()))

    def measure(task: tuple[int, int]) -> float | None:
        (train, held_out), params = parts[task[0]], grid[task[1]]
        model = fit_gbt(train, dict(params, maxIter=rounds, subsamplingRate=0.8, seed=run.seed))
        scored = probability_col(model.transform(held_out)).select(TARGET, "probability").persist()
        auc = roc_auc(scored, TARGET, "probability").first()["auc"]
        scored.unpersist()
        return auc

    # A boosting round is a few short jobs, so all fits run side by side and fill the cores between them.
    tasks = [(fold, k) for k in reversed(range(len(grid))) for fold in range(folds)]
    scores: list[list[float]] = [[] for _ in grid]
    with ThreadPoolExecutor(len(tasks)) as pool:
        for (_, k), auc in zip(tasks, pool.map(measure, tasks), strict=True):
            if auc is not None:  # a fold without one of the classes says nothing
                scores[k].append(auc)
    for train, held_out in parts:
        train.unpersist()
        held_out.unpersist()
    means = [sum(x) / len(x) if x else None for x in scores]
    best = max(range(len(grid)), key=lambda k: (means[k] is not None, means[k] or 0.0))
    return spark.createDataFrame(
        [(g["maxDepth"], g["stepSize"], rounds, m, k == best) for k, (g, m) in enumerate(zip(grid, means))],
        "max_depth int, step_size double, rounds int, mean_auc double, best boolean")


# --- ensemble ---------------------------------------------------------------------------
def _members(run: TrainingRun) -> dict[str, SavedModel]:
    return run.fitted_members()


def _member_scores(run: TrainingRun, splits: tuple[str, ...]) -> DataFrame:
    """Rows of the given parts with one probability column per member, scored once and written."""
    name = f"member_scores_{run.tag()}/{run.ensemble_path().rsplit('/', 1)[1]}"
    if not run.done(name):
        rows = run.parts().filter(F.col("split").isin("validation", "test"))
        scored = member_probabilities(_members(run), rows)
        scored.select(SOURCE_COL, KEY_COL, TARGET, "split", *[F.col(m).alias(f"p_{m}") for m in MEMBERS]).write.mode(
            "overwrite").parquet(run.path(name))
    return run.spark.read.parquet(run.path(name)).filter(F.col("split").isin(*splits))


def _loss_histories(run: TrainingRun) -> list[DataFrame]:
    """The members' loss histories, measured side by side."""
    members = _members(run)
    with ThreadPoolExecutor(len(members)) as pool:
        return list(pool.map(run.loss_history, members, members.values()))


def vote_weights_on_validation(run: TrainingRun) -> dict[str, float]:
    scores = _member_scores(run, ("validation",))
    long = ens.members_long(scores, {m: f"p_{m}" for m in MEMBERS}, label=TARGET)
    weights = ens.vote_weights(ens.member_metrics(long)).collect()  # one row per member
    return {r["member"]: float(r["weight"]) for r in weights}


def saved_ensemble(run: TrainingRun) -> SavedEnsemble:
    """The run's ensemble, fitted, weighted on the validation rows and saved if it is not yet."""
    if not path_exists(run.spark, f"{run.ensemble_path()}/_SUCCESS"):
        run.save_vote(vote_weights_on_validation(run))
    return SavedEnsemble.load(run.spark, run.ensemble_path())


def train_ensemble_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Metrics of the three members and their soft vote.

    Members, weights, loss histories and the comparison with the single model are saved.
    """
    run = _run(spark, data_root)
    run.fitted_members(("single", *MEMBERS))
    _loss_histories(run)
    weights = saved_ensemble(run).weights
    scores = _member_scores(run, ("validation", "test"))
    p_vote, _ = ens.soft_vote([F.col(f"p_{m}") for m in MEMBERS], [weights[m] for m in MEMBERS])
    items = [F.struct(F.lit(m).alias("model"), F.col(f"p_{m}").alias("probability")) for m in MEMBERS]
    items.append(F.struct(F.lit("ensemble").alias("model"), p_vote.alias("probability")))
    long = (scores.select("split", TARGET, F.explode(F.array(*items)).alias("x"))
            .select("split", TARGET, "x.model", "x.probability")
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))
    table = evaluation_row(long, TARGET, "probability", "prediction", ["model", "split"])
    wt = F.lit(None).cast("double")
    for m in MEMBERS:
        wt = F.when(F.col("model") == m, F.lit(weights[m])).otherwise(wt)
    _comparison(run, table)
    test = table.filter(F.col("split") == "test").collect()  # four rows
    acc = {r["model"]: r["accuracy"] for r in test}
    best_member = max(MEMBERS, key=lambda m: (acc[m], -MEMBERS.index(m)))
    best = "ensemble" if acc["ensemble"] > acc[best_member] else best_member
    return table.select("model", "split", *METRIC_COLUMNS, wt.alias("vote_weight"),
                        F.lit(best).alias("best"))


def _comparison(run: TrainingRun, ensemble: DataFrame) -> DataFrame:
    """The single model against the ensemble on validation and test rows, with the winner; also written.

    The ensemble wins only with a strictly higher test accuracy.
    """
    single = run.evaluation(run.fitted("single"), ("validation", "test")).withColumn("model", F.lit("single"))
    columns = ["model", "split", *METRIC_COLUMNS]
    both = single.select(*columns).unionByName(ensemble.where("model = 'ensemble'").select(*columns)).collect()  # four rows
    base = {r["split"]: r for r in both if r["model"] == "single"}
    test = {r["model"]: r["accuracy"] for r in both if r["split"] == "test"}
    best = "ensemble" if test["ensemble"] > test["single"] else "single"
    rows = [(*r, r["accuracy"] - base[r["split"]]["accuracy"], r["f1"] - base[r["split"]]["f1"], best) for r in both]
    table = run.spark.createDataFrame(rows, (
        "model string, split string, n_rows long, tn long, fp long, fn long, tp long, accuracy double, precision double, "
        "recall double, f1 double, auc double, accuracy_gain double, f1_gain double, best string"))
    table.coalesce(1).write.mode("overwrite").parquet(run.path("reports/single_and_ensemble"))
    return table


def compare_single_and_ensemble_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Train the single model and the ensemble on the same rows and compare them."""
    train_ensemble_job(spark, data_root)
    return spark.read.parquet(_run(spark, data_root).path("reports/single_and_ensemble"))


def score_with_saved_ensemble_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Every feature row scored with the saved ensemble; ``ModelMissingError`` without one."""
    run = _run(spark, data_root)
    loaded = SavedEnsemble.load(spark, run.ensemble_path())
    return loaded.score(run.features()).select(SOURCE_COL, KEY_COL, *MEMBERS, "probability", "prediction")


def evaluate_seen_records_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Test metrics apart for records that training rows hold too and for new ones.

    A record is a row id of a table; two sources can read the same table.
    """
    run = _run(spark, data_root)
    tables = F.create_map(*[F.lit(x) for s in run.specs for x in (s.name, s.table)])
    record = [tables[F.col(SOURCE_COL)].alias("table_name"), F.col(KEY_COL)]
    trained = run.part("train").select(*record).distinct().withColumn("trained", F.lit(True))
    scored = run.fitted("single").score(run.part("test")).select(*record, TARGET, "probability", "prediction")
    marked = scored.join(trained, ["table_name", KEY_COL], "left").withColumn(
        "seen", F.coalesce("trained", F.lit(False)))
    return evaluation_row(marked, TARGET, "probability", "prediction", ["seen"]).select("seen", *METRIC_COLUMNS)


def train_leak_free_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Test metrics with fills by class median over all rows and with medians of training rows only."""
    found = None
    for strategy, run in (("class_median", _run(spark, data_root)), ("median", LeakFreeRun(spark, data_root))):
        row = run.evaluation(run.fitted("single"), ("test",)).select(F.lit(strategy).alias("strategy"), *METRIC_COLUMNS)
        found = row if found is None else found.unionByName(row)
    return found


def predict_each_job(spark: SparkSession, data_root: str) -> DataFrame:
    scores = _member_scores(_run(spark, data_root), ("test",))
    return scores.select(SOURCE_COL, KEY_COL,
                         *[(F.col(f"p_{m}") > 0.5).cast("int").alias(m) for m in MEMBERS])


def logloss_history_job(spark: SparkSession, data_root: str) -> DataFrame:
    run = _run(spark, data_root)
    parts = _loss_histories(run)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "iter", "split", "logloss")


def ensemble_logloss_curve_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Validation log loss of the soft vote after every round, written next to the members' histories."""
    run = _run(spark, data_root)
    weights = saved_ensemble(run).weights
    path = run.path(f"loss_history_{run.tag()}/{run.ensemble_path().rsplit('/', 1)[1]}")
    members = [RoundScores(spark, run.model_path(m)) for m in weights]
    curve = logloss_curve(run.part("validation"), run.feature_names(), TARGET, members, list(weights.values()))
    curve.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- scoring typed-in requests ----------------------------------------------------------
def score_valid_requests(checked: DataFrame, saved: SavedModel, keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and the ``risk_tier`` of checked requests; rejected ones are kept, and their tier
    means nothing."""
    absent = {f: F.lit(0.0) for f in saved.feature_names if f not in FEATURES}
    answers = {f: F.coalesce(F.col(f), F.lit(0.0)) for f in FEATURES}
    scored = probability_col(saved.model.transform(saved.prepare(checked.withColumns({**absent, **answers}))))
    return scored.select(*keep, risk_tier((F.col("probability") > 0.5).cast("int"), F.col("probability")).alias("risk_tier"))


def score_request_rows(valid: DataFrame, saved: SavedModel, key: str = "request_id") -> DataFrame:
    """Aligned features, model probability, class, label, tier, factors and advice."""
    absent = {f: F.lit(0.0) for f in saved.feature_names if f not in FEATURES}
    # The model may scale the answers, and the rules below need them as typed.
    rows = valid.withColumn("typed", F.struct(*FEATURES)).withColumns(absent)
    out = probability_col(saved.model.transform(saved.prepare(rows))).select(key, "probability", "typed.*")
    pred = (F.col("probability") > 0.5).cast("int")
    return out.select(
        key, "probability", pred.alias("prediction"), label_text(pred).alias("label"),
        risk_tier(pred, F.col("probability")).alias("risk_tier"),
        factor_flags().alias("factors"), advice_codes(pred == 1).alias("advice"))


def score_requests_job(spark: SparkSession, data_root: str) -> DataFrame:
    run = _run(spark, data_root)
    saved = run.fitted("single")
    checked = domain_check(read_table(spark, data_root, "profile_requests"))
    rejected_requests(checked).write.mode("overwrite").parquet(fresh_dir(spark, "rejects", "requests"))
    scored = score_request_rows(checked.filter("valid"), saved)
    out = fresh_dir(spark, "scored_requests")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


__all__ = [n for n in dir() if n.endswith("_job")] + ["aligned_vector", "fit_gbt"]
