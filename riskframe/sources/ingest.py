"""Read the registered survey sources with declared schemas and validate them.

``ingest_sources`` returns, per registered source, the rows that can carry a target, plus a
load report and a quarantine table of rejected rows with the reason.  A missing or
unreadable file stops the job with an error that names the source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StructType

from riskframe.functions.columns import nan_free
from riskframe.session import table_path
from riskframe.sources.labels import attach_labels
from riskframe.sources.registry import SOURCES, TABLE_SCHEMAS, SourceSpec


class SourceLoadError(RuntimeError):
    """A registered source could not be read or does not match its declared schema."""

    def __init__(self, source: str, table: str, reason: str):
        super().__init__(f"source {source!r} (table {table!r}) failed to load: {reason}")
        self.source = source
        self.table = table


_WIDENINGS: set[tuple[type, type]] = {(IntegerType, LongType)}


def _compatible(actual: DataType, declared: DataType) -> bool:
    if actual == declared:
        return True
    return (type(actual), type(declared)) in _WIDENINGS


def read_table(spark: SparkSession, root: str, table: str, source: str | None = None) -> DataFrame:
    """Read one input table with its declared schema; NaN in doubles becomes NULL.

    The file's own footer schema is checked first (metadata only): a missing column or an
    incompatible type raises ``SourceLoadError`` instead of silently reading nulls.
    """
    declared: StructType = TABLE_SCHEMAS[table]
    path = table_path(root, table)
    who = source or table
    try:
        actual = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    except (AnalysisException, Py4JJavaError) as exc:  # the latter from an unreadable footer
        raise SourceLoadError(who, table, str(exc).splitlines()[0]) from exc
    for f in declared.fields:
        if f.name not in actual:
            raise SourceLoadError(who, table, f"column {f.name!r} is missing")
        if not _compatible(actual[f.name], f.dataType):
            raise SourceLoadError(
                who, table, f"column {f.name!r} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    return nan_free(spark.read.schema(declared).parquet(path), declared)


@dataclass
class Ingested:
    """Loaded rows per source name, the load report and the quarantined rows."""

    tables: dict[str, DataFrame]
    report: DataFrame
    rejects: DataFrame


NO_TARGET = "no target"  # reason of rows without a label row or with a null label
REPORT_COLUMNS = ["source", "table_name", "rows_read", "rows_rejected", "rows_loaded"]


def _reject_rows(df: DataFrame, source: str, table: str, key: str, reason: str) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.lit(table).alias("table_name"),
        F.col(key).cast("long").alias("source_row_id"),
        F.lit(reason).alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"),
    )


def _split_source(spark: SparkSession, root: str, s: SourceSpec, cache: dict[str, DataFrame],
                  read: Callable[[SparkSession, str, str, str], DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return (loaded rows, rejected rows, one-row counts) for one source."""
    def table(name: str) -> DataFrame:
        if name not in cache:
            cache[name] = read(spark, root, name, s.name)
        return cache[name]

    raw = table(s.table)
    if s.label_table:
        labels = table(s.label_table)
        paired = attach_labels(raw, labels, key=s.label_key, keep_unmatched=True,
                               matched_col="_has_label")
        ok = F.col("_has_label")
        loaded = paired.filter(ok).drop("_has_label")
        rejected = _reject_rows(paired.filter(~ok).drop("_has_label"), s.name, s.table, s.key,
                                NO_TARGET)
    elif s.target_column is not None and s.reject_null_target:
        ok = F.col(s.target_column).isNotNull()
        loaded = raw.filter(ok)
        rejected = _reject_rows(raw.filter(~ok), s.name, s.table, s.key, NO_TARGET)
        paired = raw.withColumn("_has_label", ok)
    else:
        loaded, rejected = raw, None
        paired = raw.withColumn("_has_label", F.lit(True))
    counts = paired.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.col("_has_label")).alias("rows_rejected"),
    ).select(
        F.lit(s.name).alias("source"), F.lit(s.table).alias("table_name"),
        "rows_read", "rows_rejected",
        (F.col("rows_read") - F.col("rows_rejected")).alias("rows_loaded"),
    )
    if rejected is None:
        rejected = _reject_rows(raw.limit(0), s.name, s.table, s.key, "")
    return loaded, rejected, counts


def ingest_sources(spark: SparkSession, root: str, specs: tuple[SourceSpec, ...] = SOURCES,
                   read: Callable[[SparkSession, str, str, str], DataFrame] = read_table) -> Ingested:
    """Read every registered source below ``root``; stop on the first source that fails.

    ``read`` gives a table for (spark, root, table, source).
    """
    if not specs:
        raise SourceLoadError("<none>", "<none>", "no source is registered")
    cache: dict[str, DataFrame] = {}
    tables: dict[str, DataFrame] = {}
    rejects: list[DataFrame] = []
    reports: list[DataFrame] = []
    for s in specs:
        loaded, rejected, counts = _split_source(spark, root, s, cache, read)
        tables[s.name] = loaded
        rejects.append(rejected)
        reports.append(counts)
    report = reduce(DataFrame.unionByName, reports)
    return Ingested(tables, report, reduce(DataFrame.unionByName, rejects))


def write_ingest_outputs(ingested: Ingested, out_dir: str) -> None:
    """Write the load report and the quarantine table below ``out_dir``."""
    ingested.report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/load_report")
    ingested.rejects.write.mode("overwrite").partitionBy("source").parquet(f"{out_dir}/quarantine")
