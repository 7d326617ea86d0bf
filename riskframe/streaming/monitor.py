"""Daily risk figures of profile requests, kept up to date while requests arrive.

Requests are taken once by ``request_id`` and counted per UTC day of ``received_at``.  The counts are the
stream's state, so a request that arrives months late corrects its day.  Each micro-batch writes the days it
changed to a folder of its own; a batch repeated after a stop replaces its folder.  A day's figures are those of
its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.requests import domain_check
from riskframe.plans.training import SavedModel
from riskframe.plans.training_jobs import score_valid_requests
from riskframe.streaming.requests import REQUEST_TABLE, use_disk_state
from riskframe.sources.registry import TABLE_SCHEMAS

COUNTS = "day date, n_requests long, n_rejected long, n_high long"


def daily_counts(requests: DataFrame, saved: SavedModel) -> DataFrame:
    """``day``, ``n_requests``, ``n_rejected`` and ``n_high`` of distinct requests, in a batch or a stream."""
    checked = domain_check(requests.dropDuplicates(["request_id"]), keep=["received_at"])
    scored = score_valid_requests(checked, saved, keep=["received_at", "valid"])
    day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("day")
    return scored.groupBy(day).agg(
        F.count("*").alias("n_requests"), F.count_if(~F.col("valid")).alias("n_rejected"),
        F.count_if(F.col("valid") & (F.col("risk_tier") == "HIGH")).alias("n_high"))


def start_risk_monitor(spark: SparkSession, landing_dir: str, model_dir: str, monitor_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Start counting requests that arrive in ``landing_dir``, scored by the model saved in ``model_dir``."""
    use_disk_state(spark)
    saved = SavedModel.load(spark, model_dir)  # frozen before the stream starts
    requests = (spark.readStream.schema(TABLE_SCHEMAS[REQUEST_TABLE])
                .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))

    def keep(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{monitor_dir}/batch_id={batch_id}")

    writer = (daily_counts(requests, saved).writeStream.outputMode("update").foreachBatch(keep)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_risk_monitor(spark: SparkSession, monitor_dir: str) -> DataFrame:
    """One row per day, with ``high_pct``, the percentage of valid requests at high risk."""
    batches = spark.read.schema(f"{COUNTS}, batch_id long").parquet(monitor_dir)
    latest = batches.groupBy("day").agg(F.max_by(F.struct("n_requests", "n_rejected", "n_high"), "batch_id").alias("x"))
    high = F.try_divide(100.0 * F.col("x.n_high"), F.col("x.n_requests") - F.col("x.n_rejected"))
    return latest.select("day", "x.*", high.alias("high_pct"))
