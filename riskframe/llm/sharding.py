"""Shards of nearly equal bytes for groups that must stay together, by largest differencing.

A partial partition deals some groups to all shards.  The method starts with one partial
partition per group, and again and again combines the two of largest spread, the heaviest part
of one with the lightest of the other.  Combining is the same for single groups and for large
partial partitions, so it runs as a tree: tasks reduce bounded sets of them to one each, until one
is left, and the choices made on the way are joined back down.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.spool import Spool
from riskframe.session import table_path

SHARDS = 16
FAN_IN = 20_000


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions into one.

    ``parts`` has a row of part sizes per partial partition.  Returns the sizes of the combined
    parts and, for every row and part, the combined part that it went to.
    """
    n, k = parts.shape
    sums: list = [sorted(zip(row.tolist(), range(k), strict=True)) for row in parts]
    # A node is a row or a combination; ``moves`` tells which part of a child became which of its parent.
    parent, moves = [-1] * (2 * n - 1), [list(range(k)) for _ in range(2 * n - 1)]
    heap = [(s[0][0] - s[-1][0], i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        new = len(sums)
        merged = []
        for part, ((x, i), (y, j)) in enumerate(zip(sums[a], reversed(sums[b]), strict=True)):
            moves[a][i] = moves[b][j] = part
            merged.append((x + y, part))
        parent[a] = parent[b] = new
        merged.sort()
        sums.append(merged)
        sums[a] = sums[b] = None
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], new))
    to = np.empty((2 * n - 1, k), np.int64)
    to[-1] = range(k)
    for node in range(2 * n - 3, -1, -1):
        to[node] = to[parent[node]][moves[node]]
    return np.array([size for size, _ in sorted(sums[-1], key=lambda x: x[1])]), to[:n]


def _reduce(shards: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        total, to = difference(np.array(rows["sizes"].tolist(), dtype=np.int64).reshape(-1, shards))
        rows["places"], rows["total"] = list(to), [total if i == 0 else None for i in range(len(rows))]
        return rows[["lot", "item", "places", "total"]]
    return run


def balanced_shards(groups: DataFrame, shards: int, spool: Spool, fan_in: int = FAN_IN) -> DataFrame:
    """``(item, size)`` with a unique ``item`` per group -> ``(item, shard)``."""
    state = groups.select("item", F.array(F.col("size"), *[F.lit(0).cast("long")] * (shards - 1)).alias("sizes"))
    count, levels = groups.count(), []
    while True:
        lots = max(1, -(-count // fan_in))
        dealt = state.withColumn("lot", F.pmod(F.xxhash64("item", F.lit(len(levels))), F.lit(lots)))
        reduced = spool.write(dealt.groupBy("lot").applyInPandas(
            _reduce(shards), "lot long, item long, places array<long>, total array<long>"), f"level-{len(levels)}")
        levels.append(reduced)
        if lots == 1:
            break
        state = reduced.where("total IS NOT NULL").select(F.col("lot").alias("item"), F.col("total").alias("sizes"))
        count = lots
    places = levels.pop().select("item", "places")
    while levels:  # where the parts of each lot went, read through one level after another
        above = places.select(F.col("item").alias("lot"), F.col("places").alias("above"))
        places = levels.pop().join(above, "lot").select(
            "item", F.transform("places", lambda p: F.get("above", p)).alias("places"))
    return places.select("item", F.get("places", F.lit(0)).cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, fan_in: int = FAN_IN) -> DataFrame:
    """Deal all documents to ``shards`` shards with nearly equal bytes; equal texts stay together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and
    ``slot``, which counts from 0 without gaps in every shard.  A null text counts as an empty one.
    Repeated rows are equal texts and get a slot each.  Only ``doc_id`` and ``text`` are read.
    """
    spool = Spool(docs.sparkSession, "sharding")
    data = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = spool.write(docs.select("doc_id", data.alias("data")).select(
        "doc_id", (F.octet_length("data") + 1).cast("long").alias("size"), F.crc32("data").alias("text_crc32"),
        F.unhex(F.md5("data")).alias("digest")), "rows")
    groups = spool.write(rows.groupBy("digest").agg(F.sum("size").alias("size"))
                         .withColumn("item", F.monotonically_increasing_id()), "groups")
    placed = spool.write(groups.select("digest", "item").join(
        balanced_shards(groups, shards, spool, fan_in), "item").select("digest", "shard"), "placed")

    # Slots: a running count inside small buckets of a shard, after the totals of the buckets before.
    dealt = spool.write(rows.join(placed, "digest").select(
        "doc_id", "size", "text_crc32", "shard", F.spark_partition_id().alias("bucket"),
        F.monotonically_increasing_id().alias("row")), "dealt")
    totals = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = totals.select("shard", "bucket", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row")) - 1
    return dealt.withColumn("inside", inside).join(before, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).alias("slot"))


def sharded_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """All ``documents`` in 16 shards balanced by bytes."""
    return shard_documents(spark.read.parquet(table_path(data_root, "documents"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
