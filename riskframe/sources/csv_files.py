"""Load the registered survey sources from delivered CSV files.

``<root>/<table>.csv`` is one file or a folder of files, read in name order.  Files are UTF-8 with a header
line that names the declared columns; fields may be quoted, with quotes doubled and line breaks inside.
Empty fields are missing values.  A file is read by one task, as a line break inside a field can only be
told from the start of the file; large deliveries come in many files.

Tables that pair by ``row_pos`` have no such column in their files: a record's position counts all records
of the table before it, over all files.  Each record gets its number inside its file while it is read, and
one small total per file gives the rest, so no task has to number all rows.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskframe.functions.columns import nan_free
from riskframe.operators.unify import union_sources, write_unified
from riskframe.session import path_exists
from riskframe.sources.ingest import SourceLoadError, ingest_sources
from riskframe.sources.registry import SOURCES, TABLE_SCHEMAS, SourceSpec

POSITION = "row_pos"
BROKEN = "schema mismatch"
_RECORD = "_record"


def file_schema(table: str) -> StructType:
    """The columns that the table's CSV files have, in order."""
    return StructType([f for f in TABLE_SCHEMAS[table].fields if f.name != POSITION])


def _read_files(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All records with their file, a number that rises inside each file, and the text of broken ones."""
    path = f"{root.rstrip('/')}/{table}.csv"
    if not path_exists(spark, path):
        raise SourceLoadError(table, table, f"no files at {path}")
    schema = StructType([*file_schema(table).fields, StructField(_RECORD, StringType())])
    records = (spark.read.schema(schema).options(
        header=True, enforceSchema=False, multiLine=True, escape='"', encoding="UTF-8", mode="PERMISSIVE",
        columnNameOfCorruptRecord=_RECORD).csv(path))
    return records.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_number"))


def _with_positions(records: DataFrame) -> DataFrame:
    """Replace file and number by the record's position among all records of the table, from 0."""
    files = records.groupBy("_file").agg(F.min("_number").alias("_first"), F.count("*").alias("_records"))
    before = files.select("_file", (F.sum("_records").over(Window.orderBy("_file")) - F.col("_records") - F.col("_first"))
                          .alias("_shift"))
    return (records.join(F.broadcast(before), "_file")  # one row per file
            .withColumn(POSITION, F.col("_number") + F.col("_shift")).drop("_file", "_number", "_shift"))


def land_csv_table(spark: SparkSession, root: str, table: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read a table's files once and write them as Parquet below ``out_dir``.

    Returns the typed rows, with NaN as null, and the broken records: those with another number of fields or
    with text where a number belongs.  Broken records keep their position.
    """
    path = f"{out_dir}/{table}"
    try:
        _read_files(spark, root, table).write.mode("overwrite").parquet(path)
    except (PySparkException, Py4JJavaError) as exc:  # the latter from a task that found another header
        raise SourceLoadError(table, table, str(exc).splitlines()[0]) from exc
    records = _with_positions(spark.read.parquet(path))
    declared = TABLE_SCHEMAS[table]
    rows = nan_free(records.where(F.col(_RECORD).isNull()).select(*declared.names), declared)
    broken = records.where(F.col(_RECORD).isNotNull()).select(
        F.lit(table).alias("table_name"), F.col(POSITION).alias("source_row_id"), F.lit(BROKEN).alias("reason"),
        F.col(_RECORD).alias("record"))
    return rows, broken


def load_csv_sources(spark: SparkSession, root: str, out_dir: str, specs: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """Load all sources from CSV files below ``root`` and return the unified table.

    Writes ``landed/`` (the typed records), ``quarantine/`` and ``unified/`` below ``out_dir``; a rerun
    replaces them.  Quarantined are broken records, once for each source that reads the table, and rows
    that cannot carry a target: for a table with a label file, those whose label record is missing or broken.
    Labels beyond the last feature record are dropped.  A source without files stops the job.
    """
    tables = {t for s in specs for t in (s.table, s.label_table) if t}
    landed = {t: land_csv_table(spark, root, t, f"{out_dir}/landed") for t in sorted(tables)}
    found = ingest_sources(spark, root, specs, read=lambda _spark, _root, table, _source: landed[table][0])
    broken = [landed[t][1].withColumn("source", F.lit(s.name)) for s in specs for t in (s.table, s.label_table) if t]
    (reduce(DataFrame.unionByName, [found.rejects, *broken])
     .write.mode("overwrite").partitionBy("source").parquet(f"{out_dir}/quarantine"))
    write_unified(union_sources(found.tables, specs), f"{out_dir}/unified")
    return spark.read.parquet(f"{out_dir}/unified")
