"""Boosted-tree training, evaluation, persistence and scoring on top of a preparation run.

Every stage writes its result below the run folder (rebalanced rows, fitted models with their
metadata, loss histories, metric tables), so a rerun resumes from the last finished stage.
Models are ``pyspark.ml`` ``GBTClassificationModel``s; the metadata next to each model holds
the trained feature order, the fitted fill values and feature choices, vote weights and an
optional scaler, so scoring never depends on the session that trained it.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.cells import weighted_cells
from riskframe.operators.ensemble import soft_vote
from riskframe.operators.metrics import evaluation_row
from riskframe.operators.impute import ImputationModel, fit_imputer
from riskframe.operators.oversample import smote
from riskframe.operators.scale import StandardScaler, fit_standard_scaler
from riskframe.operators.split import stratified_split
from riskframe.plans.boosting import HELD_OUT, boost, weighted_loss
from riskframe.plans.run import PreparationRun, read_text, write_text
from riskframe.session import fresh_dir, path_exists
from riskframe.sources.registry import KEY_COL, SOURCE_COL, TARGET

POSITIVE_WEIGHT = 1.5
# Boosted-tree profiles: rounds, learning rate, depth, row and feature sampling, bins, seed.
PROFILES: dict[str, dict] = {
    "single": dict(maxIter=300, stepSize=0.05, maxDepth=7, subsamplingRate=0.8,
                   featureSubsetStrategy="0.8", seed=42),
    "conservative": dict(maxIter=400, stepSize=0.03, maxDepth=6, subsamplingRate=0.8,
                         featureSubsetStrategy="0.8", seed=42),
    "aggressive": dict(maxIter=300, stepSize=0.05, maxDepth=9, subsamplingRate=0.8,
                       featureSubsetStrategy="0.8", seed=43),
    "balanced": dict(maxIter=350, stepSize=0.04, maxDepth=7, maxBins=128, subsamplingRate=0.8,
                     seed=44),
}
MEMBERS = ("conservative", "aggressive", "balanced")


class ModelMissingError(RuntimeError):
    """Scoring was asked for without a fitted model."""


def vectorized(df: DataFrame, feature_names: list[str], out: str = "features") -> DataFrame:
    """Add the model input vector built from ``feature_names`` in trained order."""
    return df.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double")
                                                        for c in feature_names])))


# Rows per training partition: at most about 100 MB of dense feature vectors, and at least
# enough rows that a task outweighs its scheduling cost (boosting runs a job per round).
ROWS_PER_PARTITION = 1_000_000
MIN_ROWS_PER_PARTITION = 50_000
SPREAD = 64


def training_partitions(n_rows: int) -> int:
    """Partitions for ``n_rows`` training rows: up to ``SPREAD`` of at least
    ``MIN_ROWS_PER_PARTITION`` rows, and more once they would exceed ``ROWS_PER_PARTITION`` rows.

    Row sampling is seeded per partition, so the number depends on the rows and not on the cores.
    """
    return max(1, min(SPREAD, n_rows // MIN_ROWS_PER_PARTITION), -(-n_rows // ROWS_PER_PARTITION))


def sized_for_training(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` in as many partitions as ``training_partitions`` asks for."""
    return rows.repartition(training_partitions(n_rows))


def fit_gbt(train: DataFrame, params: dict, label: str = TARGET,
            features_col: str = "features") -> GBTClassificationModel:
    """Fit a boosted-tree classifier on rows, or weighted cells of rows, holding a vector column and the label."""
    data = train.withColumnRenamed(features_col, "features").withColumn(HELD_OUT, F.lit(False))
    return boost(data, weighted_loss(POSITIVE_WEIGHT), params, label=label).model


def probability_col(model_out: DataFrame, name: str = "probability") -> DataFrame:
    return model_out.withColumn(name, vector_to_array(F.col("probability"))[1])


def round_losses(model: GBTClassificationModel, rows: DataFrame, label: str = TARGET) -> list[float]:
    """Mean log loss after every round (one pass over ``rows``; unweighted)."""
    data = rows.withColumn("weight", F.lit(1.0)).withColumn(label, F.col(label).cast("double"))
    # Spark reports 2 * log(1 + exp(-2 y F)) per row with y in {-1, 1}; the natural log loss
    # of the probability 1 / (1 + exp(-2 F)) is half of it.
    return [v / 2.0 for v in model.evaluateEachIteration(data)]


class SavedModel:
    """A fitted model folder: ``model/`` (pyspark.ml) and ``metadata`` (JSON text)."""

    def __init__(self, model: GBTClassificationModel, metadata: dict):
        self.model = model
        self.metadata = metadata

    @property
    def feature_names(self) -> list[str]:
        return self.metadata["feature_names"]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its metadata; an existing folder is replaced."""
        self.model.write().overwrite().save(f"{path}/model")
        write_text(spark, f"{path}/metadata", json.dumps(self.metadata, sort_keys=True))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedModel":
        if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
            raise ModelMissingError(f"no fitted model at {path}")
        meta = json.loads(read_text(spark, f"{path}/metadata"))
        return cls(GBTClassificationModel.read().session(spark).load(f"{path}/model"), meta)

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Apply the frozen scaler (if any) and build the input vector."""
        scaler = self.metadata.get("scaler")
        if scaler:
            rows = StandardScaler.from_json(scaler).transform(rows, constant=0.0)
        return vectorized(rows, self.feature_names)

    def score(self, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``probability`` (class 1) and ``prediction`` (1 iff probability > threshold)."""
        keep = rows.columns
        out = probability_col(self.model.transform(self.prepare(rows)))
        return out.select(*keep, "probability",
                          (F.col("probability") > F.lit(threshold)).cast("int").alias("prediction"))


class SavedEnsemble:
    """Member models with their vote weights.

    A saved ensemble is a text of weights and member folders, which lie beside it.
    """

    def __init__(self, members: dict[str, SavedModel], weights: dict[str, float]):
        self.members, self.weights = members, weights

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedEnsemble":
        """Load all members and weights; ``ModelMissingError`` if any is missing."""
        if not path_exists(spark, f"{path}/_SUCCESS"):
            raise ModelMissingError(f"no saved ensemble at {path}")
        saved = json.loads(read_text(spark, path))
        if set(saved["weights"]) != set(saved["members"]):
            raise ModelMissingError(f"members and vote weights differ at {path}")
        beside = path.rsplit("/", 1)[0]
        return cls({m: SavedModel.load(spark, f"{beside}/{folder}") for m, folder in saved["members"].items()},
                   saved["weights"])

    def score(self, rows: DataFrame) -> DataFrame:
        """Add each member's class-1 probability, their weighted mean and the prediction."""
        out = member_probabilities(self.members, rows)
        vote, prediction = soft_vote([F.col(m) for m in self.members], [self.weights[m] for m in self.members])
        return out.select("*", vote.alias("probability"), prediction.alias("prediction"))


def member_probabilities(members: dict[str, SavedModel], rows: DataFrame) -> DataFrame:
    """``rows`` with one class-1 probability column per member, all scored in one pass."""
    out = next(iter(members.values())).prepare(rows)
    for m, saved in members.items():
        model = saved.model.copy().setProbabilityCol(f"_prob_{m}").setRawPredictionCol(f"_raw_{m}").setPredictionCol(f"_pred_{m}")
        out = model.transform(out).withColumn(m, vector_to_array(F.col(f"_prob_{m}"))[1])
    return out.select(*rows.columns, *members)


class TrainingRun(PreparationRun):
    """Preparation stages plus rebalancing, fitting, evaluation and loss histories."""

    def __init__(self, spark: SparkSession, data_root: str, test: float = 0.15,
                 validation: float = 0.15, seed: int = 42, scale: bool = False, **kw):
        super().__init__(spark, data_root, **kw)
        self.test_share, self.validation_share, self.seed = test, validation, seed
        self.scale = scale

    # parts ---------------------------------------------------------------------------
    def tag(self) -> str:
        return f"t{self.test_share}_v{self.validation_share}_s{self.seed}" + ("_scaled" if self.scale else "")

    def parts(self) -> DataFrame:
        return self.split_features(self.test_share, self.validation_share, self.seed)

    def part(self, name: str) -> DataFrame:
        return self.parts().filter(F.col("split") == name)

    def feature_names(self) -> list[str]:
        return self.feature_model().feature_names()

    def scaler(self) -> StandardScaler | None:
        if not self.scale:
            return None
        name = f"scaler_{self.tag()}"
        if not self.done(name):
            names = self.feature_names()
            write_text(self.spark, self.path(name),
                       fit_standard_scaler(self.part("train"), names).to_json())
        return StandardScaler.from_json(read_text(self.spark, self.path(name)))

    def scaled(self, rows: DataFrame) -> DataFrame:
        sc = self.scaler()
        return sc.transform(rows, constant=0.0) if sc else rows

    # rebalanced training rows ----------------------------------------------------------
    def rebalanced(self, k: int = 5) -> DataFrame:
        name = f"rebalanced_{self.tag()}_k{k}"
        if not self.done(name):
            train = self.scaled(self.part("train"))
            smote(train, self.feature_names(), TARGET, k=k, seed=self.seed).write.mode(
                "overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def training_vectors(self) -> DataFrame:
        return self.rebalanced().select(TARGET, array_to_vector("features").alias("features"))

    def training_cells(self, bins: int = 32) -> DataFrame:
        """The rebalanced rows as weighted cells for a learner with so many bins, sized for training."""
        name = f"cells_{self.tag()}_b{bins}"
        if not self.done(name):
            weighted_cells(self.rebalanced(), TARGET, len(self.feature_names()), bins).write.mode("overwrite").parquet(self.path(name))
        cells = self.spark.read.parquet(self.path(name))
        return sized_for_training(cells, cells.count())

    # fitting -------------------------------------------------------------------------
    def model_path(self, profile: str, suffix: str = "", params: dict | None = None) -> str:
        own = params or PROFILES[profile]
        key = hashlib.sha256(json.dumps(own, sort_keys=True).encode()).hexdigest()[:8]
        return self.path(f"models_{self.tag()}/{profile}{suffix}-{key}")

    def metadata(self, extra: dict | None = None) -> dict:
        meta = {"feature_names": self.feature_names(),
                "imputer": self.imputer().to_json(),
                "feature_model": self.feature_model().to_json()}
        sc = self.scaler()
        if sc:
            meta["scaler"] = sc.to_json()
        meta.update(extra or {})
        return meta

    def fitted(self, profile: str, params: dict | None = None, suffix: str = "") -> SavedModel:
        path = self.model_path(profile, suffix, params)
        if not path_exists(self.spark, f"{path}/metadata/_SUCCESS"):
            train = self.training_cells((params or PROFILES[profile]).get("maxBins", 32)).persist()
            saved = SavedModel(fit_gbt(train, params or PROFILES[profile]),
                               self.metadata({"profile": profile, "params": params or PROFILES[profile],
                                              "vote_weights": {profile: 1.0}}))
            saved.save(self.spark, path)
            train.unpersist()
            return saved
        return SavedModel.load(self.spark, path)

    def fitted_members(self, profiles: tuple[str, ...] = MEMBERS) -> dict[str, SavedModel]:
        """Fit several profiles at the same time on one persisted training set.

        A boosting round is a few short jobs, so fits side by side fill the cores that one alone
        leaves idle.
        """
        missing = [p for p in profiles if not path_exists(self.spark, f"{self.model_path(p)}/metadata/_SUCCESS")]
        if missing:
            bins = {p: PROFILES[p].get("maxBins", 32) for p in missing}
            train = {b: self.training_cells(b).persist() for b in sorted({*bins.values()})}

            def fit(profile: str) -> None:
                model = fit_gbt(train[bins[profile]], PROFILES[profile])
                SavedModel(model, self.metadata({"profile": profile, "params": PROFILES[profile],
                                                 "vote_weights": {profile: 1.0}})).save(self.spark, self.model_path(profile))

            with ThreadPoolExecutor(len(missing)) as pool:
                list(pool.map(fit, missing))
            for cells in train.values():
                cells.unpersist()
        return {p: SavedModel.load(self.spark, self.model_path(p)) for p in profiles}

    def ensemble_path(self) -> str:
        """Where the vote over the current member profiles is saved, beside its members."""
        folders = [self.model_path(m).rsplit("/", 1)[1] for m in MEMBERS]
        return self.path(f"models_{self.tag()}/ensemble-{hashlib.sha256(repr(folders).encode()).hexdigest()[:8]}")

    def save_vote(self, weights: dict[str, float]) -> None:
        """Save the vote, and each member's weight in its own metadata."""
        for m, weight in weights.items():
            meta = f"{self.model_path(m)}/metadata"
            write_text(self.spark, meta, json.dumps({**json.loads(read_text(self.spark, meta)), "vote_weights": {m: weight}},
                                                    sort_keys=True))
        folders = {m: self.model_path(m).rsplit("/", 1)[1] for m in weights}
        write_text(self.spark, self.ensemble_path(), json.dumps({"members": folders, "weights": weights}))

    # evaluation ----------------------------------------------------------------------
    def scored(self, saved: SavedModel, split: str) -> DataFrame:
        rows = self.part(split)
        return saved.score(rows.drop("split"))

    def evaluation(self, saved: SavedModel, splits: tuple[str, ...]) -> DataFrame:
        parts = self.parts().filter(F.col("split").isin(*splits))
        # Counts, distinct scores and ranks each read the rows, which go through the model once.
        path = fresh_dir(self.spark, "scored")
        saved.score(parts).select("split", TARGET, "probability", "prediction").write.parquet(path)
        scored = self.spark.read.parquet(path)
        return evaluation_row(scored, TARGET, "probability", "prediction", ["split"]).select(
            "split", "n_rows", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "auc")

    def loss_history(self, profile: str, saved: SavedModel) -> DataFrame:
        name = f"loss_history_{self.tag()}/{self.model_path(profile).rsplit('/', 1)[1]}"
        if not self.done(name):
            learn = self.training_vectors()
            val = saved.prepare(self.part("validation")).select(TARGET, "features")
            rows = [(profile, i, "learn", float(v)) for i, v in enumerate(round_losses(saved.model, learn))]
            rows += [(profile, i, "validation", float(v))
                     for i, v in enumerate(round_losses(saved.model, val))]
            self.spark.createDataFrame(rows, "model string, iter int, split string, logloss double"
                                       ).coalesce(1).write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))


class LeakFreeRun(TrainingRun):
    """A training run whose indicators and fills are learned from the training rows alone.

    The parts are those of a plain run, as they depend on row keys and targets only.
    """

    def __init__(self, spark: SparkSession, data_root: str, **kw):
        super().__init__(spark, data_root, **kw)
        self.plain = TrainingRun(spark, data_root, **kw)
        self.run_dir = f"{self.run_dir}/leak_free_{self.tag()}"

    def unified(self) -> DataFrame:
        return self.plain.unified()

    def imputer(self) -> ImputationModel:
        if not self.done("clean_model"):
            rows = self.unified().filter(F.col(TARGET).isNotNull())
            stratified_split(rows, self.test_share, self.validation_share, self.seed).filter(
                "split = 'train'").drop("split").write.mode("overwrite").parquet(self.path("train_rows"))
            train = self.spark.read.parquet(self.path("train_rows"))
            write_text(self.spark, self.path("clean_model"),
                       fit_imputer(train, self.threshold, strategy="median").to_json())
        return ImputationModel.from_json(read_text(self.spark, self.path("clean_model")))


def scored_ids(scored: DataFrame) -> DataFrame:
    return scored.select(SOURCE_COL, KEY_COL, TARGET, "probability", "prediction")
