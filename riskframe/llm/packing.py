"""Packing documents into sequences of bounded length with a grouping genetic algorithm.

Documents longer than a sequence are cut into full sequences and one shorter first piece; all
shorter pieces are then packed.  A chromosome is a list of sequences (whole groups of pieces).
Crossover injects well-filled sequences of one parent into another, drops the sequences that
hold the same pieces twice, and puts the displaced pieces back by best fit.

Pieces are dealt at random into lots of bounded size.  Several islands evolve each lot, each in
a task of its own, and after every epoch an island passes its best packing to the next one.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.spool import Spool
from riskframe.llm.tokens import process_encoder
from riskframe.session import table_path

SEQUENCE = 2048
LOT_PIECES = 8000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 20  # in a row without a sequence saved, after which an island rests
POPULATION = 8
_PIECES = "doc_id long, row long, piece int, start long, length long, ids_crc32 long"


class _Gaps:
    """Open sequences by free space; finds the tightest one that still takes a piece."""

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.bins, self.lengths, self.capacity = bins, lengths, capacity
        self.open: dict[int, list[int]] = {}
        self.mask = 0
        for k, pieces in enumerate(bins):
            self._put(k, capacity - sum(lengths[i] for i in pieces))

    def _put(self, k: int, free: int) -> None:
        self.open.setdefault(free, []).append(k)
        self.mask |= 1 << free

    def add(self, i: int) -> None:
        need = self.lengths[i]
        above = self.mask >> need
        if above:
            free = need + (above & -above).bit_length() - 1
            k = self.open[free].pop()
            if not self.open[free]:
                self.mask ^= 1 << free
            self.bins[k].append(i)
        else:
            k, free = len(self.bins), self.capacity
            self.bins.append([i])
        self._put(k, free - need)


def best_fit(bins: list[list[int]], pieces: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Add ``pieces``, longest first, each to the fullest sequence that takes it."""
    gaps = _Gaps(bins, lengths, capacity)
    for i in sorted(pieces, key=lengths.__getitem__, reverse=True):
        gaps.add(i)
    return gaps.bins


def fitness(bins: list[list[int]], lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences first; then fuller ones, which leave room in the others."""
    return -len(bins), sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(mother: list[list[int]], father: list[list[int]], lengths: list[int], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """Inject well-filled sequences of ``father`` into ``mother`` and repair the packing."""
    ranked = sorted(father, key=lambda b: capacity - sum(lengths[i] for i in b))
    good = ranked[:max(1, len(ranked) // 2)]
    injected = [list(b) for b in rng.sample(good, max(1, len(good) // 4))]
    taken = {i for b in injected for i in b}
    whole, displaced = [], []
    for b in mother:
        if taken.isdisjoint(b):
            whole.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    # Also reopen the emptiest sequences, so that their pieces can fill gaps elsewhere.
    whole.sort(key=lambda b: sum(lengths[i] for i in b), reverse=True)
    for b in whole[len(whole) - max(1, len(whole) // 20):]:
        displaced += b
    whole = whole[:len(whole) - max(1, len(whole) // 20)]
    return best_fit(injected + whole, displaced, lengths, capacity)


def evolve(population: list[list[list[int]]], lengths: list[int], capacity: int, generations: int,
           rng: random.Random) -> list[list[list[int]]]:
    """Crossover on one island, up to the least possible number of sequences.

    Ends earlier only once ``generations`` in a row have saved no sequence.
    """
    def score(bins):
        return fitness(bins, lengths, capacity)
    bound = -(-sum(lengths) // capacity)
    population.sort(key=score, reverse=True)
    idle = 0
    while len(population[0]) > bound and idle < generations:
        before = len(population[0])
        mother, father = rng.sample(population, 2)
        population[-1] = crossover(mother, father, lengths, capacity, rng)
        population.sort(key=score, reverse=True)
        idle = 0 if len(population[0]) < before else idle + 1
    return population


def first_population(lengths: list[int], capacity: int, size: int, rng: random.Random) -> list[list[list[int]]]:
    """Best fit by falling length, and variants in which some sequences start at random."""
    everything = range(len(lengths))
    population = [best_fit([], list(everything), lengths, capacity)]
    for _ in range(size - 1):
        start = set(rng.sample(everything, len(lengths) // 10))
        bins = best_fit([[i] for i in start], [i for i in everything if i not in start], lengths, capacity)
        population.append(bins)
    return population


def _cut(tokenizer_path: str | None, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, row, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                        encoder.documents(batch.column(2)), strict=True):
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, row, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "row", "piece", "start", "length", "ids_crc32"])
    return run


def _island(capacity: int, generations: int, size: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Rows: the lot's pieces, with the packings that other islands passed on, if any."""
        rows = rows.sort_values(["row", "piece"], ignore_index=True)
        lengths = rows["length"].tolist()
        lot, island, epoch = (int(rows[c].iloc[0]) for c in ("lot", "island", "epoch"))
        rng = random.Random(f"{lot}/{island}/{epoch}")
        passed = np.array(rows["packings"].tolist(), dtype=np.int64).reshape(len(rows), -1)
        population = []
        for column in passed.T:
            bins: dict[int, list[int]] = {}
            for i, b in enumerate(column.tolist()):
                bins.setdefault(b, []).append(i)
            population.append(list(bins.values()))
        if len(population) < 2:
            population += first_population(lengths, capacity, size, rng)
        population = evolve(population, lengths, capacity, generations, rng)
        out = np.empty((len(rows), 2), np.int64)
        for k in range(2):
            for b, pieces in enumerate(population[k]):
                out[pieces, k] = b
        rows["packings"] = list(out)
        rows["used"] = len(population[0])
        return rows[["lot", "island", "row", "piece", "length", "packings", "used"]]
    return run


_SHAPE = "lot long, island int, row long, piece int, length long, packings array<long>, used int"


def pack_pieces(pieces: DataFrame, spool: Spool, capacity: int = SEQUENCE, lot_pieces: int = LOT_PIECES) -> DataFrame:
    """Assign ``(row, piece, length)`` to sequences: adds ``sequence_id`` and ``offset``."""
    short = pieces.where(F.col("length") < capacity).select("row", "piece", "length")
    lots = max(1, -(-short.count() // lot_pieces))
    dealt = short.withColumn("lot", F.pmod(F.xxhash64("row", "piece"), F.lit(lots)))
    state = (dealt.withColumn("packings", F.array().cast("array<long>"))
             .withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS))))))
    for epoch in range(EPOCHS):
        # The rows are small and the work on them is not, so each island gets a task whatever its bytes.
        spread = state.withColumn("epoch", F.lit(epoch)).repartition(lots * ISLANDS, "lot", "island")
        evolved = spread.groupBy("lot", "island").applyInPandas(
            _island(capacity, GENERATIONS, POPULATION), _SHAPE)
        state = spool.write(evolved, f"epoch-{epoch}")
        if epoch + 1 < EPOCHS:  # elites move on: each island keeps its best and gets its neighbour's
            moved = state.select(
                "lot", ((F.col("island") + 1) % ISLANDS).alias("island"), "row", "piece",
                F.col("packings")[0].alias("guest"))
            state = state.join(moved, ["lot", "island", "row", "piece"]).withColumn(
                "packings", F.array(F.col("packings")[0], F.col("packings")[1], "guest"))
    best = (state.groupBy("lot").agg(F.min(F.struct("used", "island")).alias("best"))
            .select("lot", F.col("best.island").alias("island")))
    chosen = state.join(best, ["lot", "island"]).withColumn("bin", F.col("packings")[0])
    place = Window.partitionBy("lot", "bin").orderBy("row", "piece")
    packed = chosen.select("row", "piece", (F.col("bin") * lots + F.col("lot")).alias("sequence_id"),
                           (F.sum("length").over(place) - F.col("length")).alias("offset"))
    # Full pieces take a sequence each, numbered below zero.
    full = pieces.where(F.col("length") == capacity).select(
        "row", "piece", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the whole text of every document, as token ids with an end id, into sequences.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Only documents longer than
    ``capacity`` are cut.  A null or empty text is the end id alone; repeated rows are packed as
    often as they occur, and a null ``doc_id`` is kept.  Only ``doc_id`` and ``text`` are read.
    """
    spool = Spool(docs.sparkSession, "packing")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       F.col("text").cast("string").alias("text"))
    pieces = spool.write(rows.mapInArrow(_cut(tokenizer_path, capacity), _PIECES), "pieces")
    return pieces.join(pack_pieces(pieces, spool, capacity), ["row", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_root, "documents")))
