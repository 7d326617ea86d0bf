"""Append arriving employee-survey responses to the unified table with Structured Streaming.

New Parquet files in the landing folder are read with the declared schema, mapped by the
same unify expressions as the batch job (both burnout source names, one scan) and written
beside the unified table, in a folder per micro-batch that ``read_unified`` reads along with it.
A batch that is repeated after a stop replaces its own folder, so no row is lost or doubled.  No
watermark is needed - the step is stateless, so late responses are appended like any other.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.columns import nan_free
from riskframe.operators.unify import UNIFIED_COLUMNS, arrivals_path, group_shared, unify_source
from riskframe.session import write_parts
from riskframe.sources.registry import SOURCE_COL, SOURCES, TABLE_SCHEMAS

SURVEY_TABLE = "burnout_survey"


def survey_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The unified rows of every survey response arriving in ``landing_dir``."""
    schema = TABLE_SCHEMAS[SURVEY_TABLE]
    raw = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(landing_dir))
    clean = nan_free(raw, schema)
    specs = tuple(s for s in SOURCES if s.table == SURVEY_TABLE)
    (spec, names), = group_shared(specs)
    return unify_source(clean, spec, names).select(*UNIFIED_COLUMNS)


def start_survey_append(spark: SparkSession, landing_dir: str, unified_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int = 1) -> StreamingQuery:
    """Start the append; with ``available_now`` it stops once the landing folder is drained."""
    stream_id = sha256(checkpoint_dir.encode()).hexdigest()[:12]
    folder = f"{arrivals_path(unified_dir)}/stream_id={stream_id}"

    def append(batch: DataFrame, batch_id: int) -> None:
        write_parts(batch, SOURCE_COL, f"{folder}/batch_id={batch_id}")

    writer = (survey_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(append).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
