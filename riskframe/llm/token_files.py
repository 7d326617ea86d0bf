"""Token-id files: Parquet tables with one list of ids per document.

Ids are integers in a small range, so the list column is dictionary-encoded (16 bits an id for a
vocabulary of 50,000) or, for large vocabularies, delta-encoded.  Row groups have a set size and
pages carry an index, so a reader that wants a few documents, or only their lengths, reads only
those pages and columns.

Layout of a file set: rows in ascending ``doc_id`` over files and within each file; columns
``doc_id``, ``n_tokens`` and ``ids``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.spool import Spool
from riskframe.llm.tokens import process_encoder
from riskframe.session import table_path

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
BATCH_DOCS = 200


def _encoded(tokenizer_path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(tokenizer_path)
        for batch in batches:
            documents = encoder.documents(batch.column(1))
            for start in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(start, BATCH_DOCS)
                ids = list(islice(documents, part.num_rows))
                ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends).astype(np.int64)), lists], ["doc_id", "n_tokens", "ids"])
    return run


def file_options(encoding: str = "dictionary") -> dict[str, str]:
    """Writer options for ``dictionary`` or ``delta`` encoding of the ids."""
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"encoding must be 'dictionary' or 'delta', not {encoding!r}")
    return {"parquet.enable.dictionary": str(encoding == "dictionary").lower(), "parquet.writer.version": "v2",
            "parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.size": str(PAGE_BYTES),
            "parquet.dictionary.page.size": str(1 << 20), "compression": "zstd"}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None,
                      encoding: str = "dictionary") -> None:
    """Encode the whole text of every document and write the files at ``path``.

    Each document ends with id 0.  A null or empty text has that id alone.  Repeated rows are
    written as often as they occur, rows without ``doc_id`` come first.  Only ``doc_id`` and
    ``text`` are read; an empty table gives files without rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encoded(tokenizer_path), "doc_id long, n_tokens long, ids array<int>")
     .write.options(**file_options(encoding)).parquet(path))


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``start``, the number of ids before the document.

    Reads no ids.  Files follow each other by their smallest ``doc_id``, so starts come from a
    total per file and a running sum inside each file.
    """
    rows = (spark.read.parquet(path).select("doc_id", "n_tokens", F.col("_metadata.file_name").alias("file"),
                                            F.col("_metadata.row_index").alias("row")))
    files = rows.groupBy("file").agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("first"),
                                     F.sum("n_tokens").alias("total"))
    before = files.select("file", (F.sum("total").over(Window.orderBy("first", "file")) - F.col("total")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return rows.withColumn("inside", inside).join(F.broadcast(before), "file").select(
        "doc_id", "file", "row", "n_tokens", (F.col("before") + F.col("inside")).alias("start"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2).values.to_numpy(zero_copy_only=False).astype("<u4")
        ends = batch.column(2).offsets.to_pylist()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sums, pa.int64())],
                                         ["file", "row", "ids_crc32"])


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """CRC-32 of each document's ids as little-endian unsigned 32-bit integers, by file and row."""
    rows = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file"),
                                           F.col("_metadata.row_index").alias("row"), "ids")
    return rows.mapInArrow(_checksums, "file string, row long, ids_crc32 long")


def written_token_digests(spark: SparkSession, data_root: str) -> DataFrame:
    """Write ``documents`` as token files, read them back, and return each document's place,
    length and checksum."""
    path = f"{Spool(spark, 'token-files').root}/ids"
    write_token_files(spark.read.parquet(table_path(data_root, "documents")), path)
    return (token_starts(spark, path).join(token_checksums(spark, path), ["file", "row"])
            .select("doc_id", "start", "n_tokens", "ids_crc32"))
