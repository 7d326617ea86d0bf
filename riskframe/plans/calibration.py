"""Risk percentages corrected to the share of people who really burn out.

Rebalanced training rows make a model's probabilities too high.  The correction is the non-decreasing function of
the probability with the least squared error over validation rows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.training import LeakFreeRun, SavedModel
from riskframe.sources.registry import TARGET


def _input(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_input", array_to_vector(F.array("probability")))


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Learn the correction from rows with ``probability`` and the target.

    Equal probabilities are first brought together, so the fit sees one row for each.
    """
    distinct = scored.groupBy("probability").agg(F.avg(TARGET).alias("share"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol="_input", labelCol="share", weightCol="n", predictionCol="calibrated").fit(
        _input(distinct))


def calibrated(scored: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Add ``calibrated``, the corrected probability."""
    return model.transform(_input(scored)).drop("_input")


def calibration_report(scored: DataFrame) -> DataFrame:
    """Rows, mean probability before and after correction and share burned out, per tenth of the probability."""
    band = F.least(F.floor(10 * F.col("probability")), F.lit(9)).cast("int").alias("band")
    return scored.groupBy(band).agg(
        F.count("*").alias("n_rows"), F.avg("probability").alias("mean_probability"),
        F.avg("calibrated").alias("mean_calibrated"), F.avg(TARGET).alias("burned_share"))


def calibrate_risk_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Learn the correction of the saved leak-free model, save it beside the model, and check it on test rows."""
    run = LeakFreeRun(spark, data_root)
    saved, path = SavedModel.load(spark, run.model_path("single")), f"{run.model_path('single')}/calibration"
    fit_calibration(saved.score(run.part("validation"))).write().overwrite().save(path)
    return calibration_report(calibrated(saved.score(run.part("test")), IsotonicRegressionModel.load(path)))
