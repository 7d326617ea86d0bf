"""Score arriving profile requests once per request with a frozen model.

Requests are read as a stream with the declared schema, validated by the same column rules as
the batch job, and resends (exact copies) are removed with streaming deduplication on
``request_id``.  Two queries share the input: valid requests are scored and appended to the
scored sink, rejected ones with their violations to the reject sink.  Each has its own
checkpoint and an exactly-once file sink, so a restart neither loses nor repeats a request.

Without ``dedup_horizon`` the deduplication state keeps every request id (held in the
RocksDB state store, spilling to disk), so a resend is caught however late it comes.  With a
horizon (for example ``"60 days"``) state older than the event-time watermark on
``received_at`` is dropped; requests arriving later than the horizon are then dropped too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.columns import nan_free
from riskframe.operators.requests import domain_check
from riskframe.plans.training import SavedModel
from riskframe.plans.training_jobs import score_request_rows
from riskframe.sources.registry import TABLE_SCHEMAS

REQUEST_TABLE = "profile_requests"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep stream state in RocksDB unless the session names another store."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

def request_stream(spark: SparkSession, landing_dir: str, dedup_horizon: str | None = None,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Validated, deduplicated requests arriving in ``landing_dir``."""
    schema = TABLE_SCHEMAS[REQUEST_TABLE]
    raw = nan_free(spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
                   .parquet(landing_dir), schema)
    if dedup_horizon:
        unique = (raw.withWatermark("received_at", dedup_horizon)
                  .dropDuplicatesWithinWatermark(["request_id"]))
    else:
        unique = raw.dropDuplicates(["request_id"])
    return domain_check(unique)


def start_request_scoring(spark: SparkSession, landing_dir: str, model_dir: str,
                          scored_dir: str, rejects_dir: str, checkpoint_dir: str,
                          available_now: bool = True, dedup_horizon: str | None = None,
                          max_files_per_trigger: int = 1) -> list[StreamingQuery]:
    """Start the scoring and reject queries; returns both handles."""
    use_disk_state(spark)
    saved = SavedModel.load(spark, model_dir)  # frozen before the stream starts
    checked = request_stream(spark, landing_dir, dedup_horizon, max_files_per_trigger)

    def sink(df: DataFrame, path: str, name: str):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint_dir}/{name}").outputMode("append"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    scored = score_request_rows(checked.filter(F.col("valid")), saved)
    rejects = checked.filter(~F.col("valid"))
    return [sink(scored, scored_dir, "scored"), sink(rejects, rejects_dir, "rejects")]
