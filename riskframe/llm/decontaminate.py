"""Benchmark decontamination: short test items found inside long documents.

Items are partitioned by size.  All items of a partition get a MinHash sketch of the same length,
the smallest hashes of their shingles, just long enough that a document which contains the wanted
share of an item must hold one of them: an item of n shingles may miss n - ceil(t * n).  So the
search misses nothing, and a long document costs no more than one look at its shingles.
Candidates are then verified by exact containment.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.spool import Spool
from riskframe.llm.words import WordHasher, shingle_set
from riskframe.session import table_path

WIDTH = 5
CONTAINED = "0.8"
#: Bits of the filter of sketch hashes that every task holds (4 MB), whatever the number of items.
FILTER_BITS = 1 << 25


def sketch_length(n: int, threshold: Fraction) -> int:
    """Sketch length of the size partition of ``n``, which ends at the next power of two."""
    largest = 1 << max(0, n - 1).bit_length()
    return min(n, largest - ceil(threshold * largest) + 1)


def _item_sets(width: int, threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [shingle_set(hasher.hashes(t.as_py()), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([s[:sketch_length(len(s), threshold)].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["item_id", "shingles", "sketch"])
    return run


def _filter_words(sketches: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for every sketch hash."""
    at = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    words = (sketches.select(F.shiftright(at, 6).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def _search(width: int, bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, words = WordHasher(), bitmap.value
        for batch in batches:
            rows, found = [], []
            for k, text in enumerate(batch.column(1)):
                s = shingle_set(hasher.hashes(text.as_py()), width)
                at = s & np.uint64(FILTER_BITS - 1)
                hits = s[(words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)) == 1]
                if len(hits):
                    rows.append(k)
                    found.append(hits.view(np.int64))
            part = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(pa.int64()))],
                                             ["doc_id", "text", "hits"])
    return run


def _verify(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, last, own = WordHasher(), None, None
        for batch in batches:
            shared = []
            for row, text, item in zip(batch.column("row").to_pylist(), batch.column("text"),
                                       batch.column("shingles"), strict=True):
                if row != last:
                    last, own = row, shingle_set(hasher.hashes(text.as_py()), width)
                wanted = item.values.to_numpy().view(np.uint64)
                shared.append(len(np.intersect1d(own, wanted, assume_unique=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), batch.column("item_id"), pa.array(shared, pa.int64()),
                 pa.array([len(x) for x in batch.column("shingles")], pa.int64())],
                ["doc_id", "text_hash", "item_id", "n_shared", "n_item"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, threshold: str = CONTAINED) -> DataFrame:
    """Documents that contain a benchmark item: one row per document row and item.

    An item counts as contained when at least ``threshold`` of its distinct ``width``-word shingles
    occur in the document (words as lower-cased runs between blanks).  Columns: ``doc_id``,
    ``text_hash`` (xxhash64 of the text), ``item_id``, ``n_shared``, ``n_item``.  An item of fewer
    words than ``width`` is found only as a whole text; null and blank items and texts match nothing.
    Repeated rows are reported each.  Reads ``doc_id``, ``text`` and ``item_id``, ``text``.
    """
    spark, share = docs.sparkSession, Fraction(threshold)
    spool = Spool(spark, "leaks")
    wanted = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = spool.write(wanted.mapInArrow(
        _item_sets(width, share), "item_id long, shingles array<long>, sketch array<long>")
        .withColumn("item", F.monotonically_increasing_id()), "items")
    sketches = items.select("item", F.explode("sketch").alias("hash"))
    bitmap = spark.sparkContext.broadcast(_filter_words(sketches))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    near = spool.write(texts.mapInArrow(_search(width, bitmap), "doc_id long, text string, hits array<long>")
                       .withColumn("row", F.monotonically_increasing_id()), "candidates")
    pairs = (near.select("row", F.explode("hits").alias("hash")).join(sketches, "hash")
             .select("row", "item").distinct())
    full = (pairs.join(near.select("row", "doc_id", "text", F.xxhash64("text").alias("text_hash")), "row")
            .join(items.select("item", "item_id", "shingles"), "item"))
    checked = full.mapInArrow(_verify(width), "doc_id long, text_hash long, item_id long, n_shared long, n_item long")
    return checked.where(F.col("n_shared") * share.denominator >= F.col("n_item") * share.numerator)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(docs["text"]) == leaks["leak_hash"])
    return docs.join(leaks, same, "left_anti")


def leaked_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Benchmark items found in ``documents``."""
    return find_leaks(*(spark.read.parquet(table_path(data_root, t)) for t in ("documents", "benchmark")))
