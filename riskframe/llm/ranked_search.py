"""Ranked lexical search of many items at once over all documents, with each bag of words scored once.

Documents are cut down to the terms that items use.  What a document scores depends only on how often it
has each of these terms and on its length class, so documents equal in both form one class.  Classes are
found by hash and told apart by their content; each is scored once, and its members take the score in
ascending order of ``doc_id``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.spool import Spool
from riskframe.llm.terms import LETTERS_AND_DIGITS, chunks, flat_terms
from riskframe.session import table_path

ITEM_BYTES = 4 << 20
EXPANDED = 4_000_000
_BAGS = "doc_id long, n long, bag binary"
_LEADERS = "item int, score long, members array<long>"


class Items:
    """The items of one search: their distinct terms, and for each term the items that have it."""

    def __init__(self, texts: list[str | None]):
        places: dict[bytes, int] = {}
        postings: list[tuple[int, int, int]] = []
        for item, text in enumerate(texts):
            terms, _ = flat_terms([(text or "").encode()], LETTERS_AND_DIGITS)
            for term, times in Counter(terms.to_pylist()).items():
                postings.append((places.setdefault(term, len(places)), item, times))
        self.n_items, self.terms = len(texts), pa.array(list(places), pa.binary())
        table = np.array(sorted(postings), np.int64).reshape(-1, 3)
        self.item, self.times = table[:, 1], table[:, 2]
        self.start = np.searchsorted(table[:, 0], np.arange(len(places) + 1))


def _bags(terms: pa.Array):
    """Length in terms of each document with any, and its counts of ``terms`` as pairs of 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column(1)):
                words, owner = flat_terms(texts, LETTERS_AND_DIGITS)
                n = np.bincount(owner, minlength=len(texts))
                place = pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy(zero_copy_only=False)
                known = place >= 0
                seen, times = np.unique(owner[known] * len(terms) + place[known], return_counts=True)
                doc, term = np.divmod(seen, len(terms) or 1)
                ends = 8 * np.cumsum(np.bincount(doc, minlength=len(texts)))
                bags = pa.Array.from_buffers(pa.binary(), len(texts), [
                    None, pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32)),
                    pa.py_buffer(np.stack([term, times], axis=1).astype("<i4").tobytes())])
                some = pa.array(np.flatnonzero(n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)).take(some), pa.array(n).take(some), bags.take(some)],
                    ["doc_id", "n", "bag"])
    return run


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, term and count of every pair in an array of bags."""
    values = bags.to_pylist()
    flat = np.frombuffer(b"".join(values), "<i4").astype(np.int64)
    return np.repeat(np.arange(len(values)), [len(b) // 8 for b in values]), flat[::2], flat[1::2]


def _holders(n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column(0))[1], minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "holders"])
    return run


def class_scores(items: Items, weights: np.ndarray, bags: pa.Array, m: np.ndarray) -> np.ndarray:
    """Score of every class for every item, in 64-bit integers."""
    scores = np.zeros(len(bags) * items.n_items, np.int64)
    owner, term, times = _pairs(bags)
    gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * m[owner]))
    width = items.start[term + 1] - items.start[term]
    done = np.cumsum(width) // EXPANDED
    for part in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(done)) + 1):
        each = np.repeat(part, width[part])
        within = np.arange(len(each)) - np.repeat(np.cumsum(width[part]) - width[part], width[part])
        at = items.start[term[each]] + within
        np.add.at(scores, owner[each] * items.n_items + items.item[at], gain[each] * items.times[at])
    return scores.reshape(len(bags), items.n_items)


def _leaders(items: Items, weights: np.ndarray, top: int):
    """The ``top`` classes of every item among some of the classes.

    Rows of (bag, m, members); the first class among equals is the one with the smallest member.  A
    document among an item's best belongs to one of its best classes in this order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, list[int]]]] = [[] for _ in range(items.n_items)]
        for batch in batches:
            step = max(1, EXPANDED // items.n_items)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                members = part.column(2).to_pylist()
                order = np.array(sorted(range(len(members)), key=members.__getitem__))
                scores = class_scores(items, weights, part.column(0), part.column(1).to_numpy())[order]
                first = np.argsort(-scores, axis=0, kind="stable")[:top]
                for item, leaders in enumerate(best):
                    leaders += [(-int(score), members[order[k]])
                                for k, score in zip(first[:, item], scores[first[:, item], item], strict=True) if score > 0]
                    leaders.sort()
                    del leaders[top:]
        rows = [(item, -score, members) for item, leaders in enumerate(best) for score, members in leaders]
        columns = zip(*rows, strict=True) if rows else [()] * 3
        kinds = pa.int32(), pa.int64(), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["item", "score", "members"])
    return run


def _search(docs: DataFrame, keys: list, texts: list[str | None], top: int, spool: Spool, name: str) -> DataFrame:
    items = Items(texts)
    bags = spool.write(docs.mapInArrow(_bags(items.terms), _BAGS), f"bags-{name}")
    n_docs, length = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(items.terms), np.int64)
    for r in bags.select("bag").mapInArrow(_holders(len(items.terms)), "term long, holders long").groupBy("term").agg(
            F.sum("holders").alias("holders")).collect():  # a row per term of the items at most
        holders[r["term"]] = r["holders"]
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    m = F.expr(f"100 - 75 + (75BD * n * {n_docs}) div {max(length, 1)}")
    same = ("hash", "bag", "m")
    members = (bags.where(F.length("bag") > 0).select("doc_id", "bag", m.alias("m"))
               .where("doc_id IS NOT NULL").withColumn("hash", F.xxhash64("bag", "m"))
               .withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("doc_id")))
               .where(F.col("place") <= top))
    classes = members.groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
    leaders = classes.select("bag", "m", "members").mapInArrow(_leaders(items, weights, top), _LEADERS)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = (leaders.select("item", "score", F.explode("members").alias("doc_id"))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    ids = docs.sparkSession.createDataFrame(list(enumerate(keys)), "item int, item_id long")
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores rank by ascending ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are not read.
    Null, empty and termless texts have no terms: such items find nothing, such documents are not counted.
    Texts are read whole.  Repeated document rows are documents of their own; those without ``doc_id``
    count for the weights but are not returned.  Items equal in id and text are searched once; equal ids with
    different texts are ranked apart.  No documents or no items give no rows.

    Items are taken in blocks of about ``ITEM_BYTES`` of text, with one pass over the documents for each.
    """
    spool = Spool(docs.sparkSession, "search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = spool.write(items.select(F.col("item_id").cast("long").alias("item_id"),
                                     F.col("text").cast("string").alias("text")).distinct(), "items")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        found.append(_search(docs, [r["item_id"] for r in rows], [r["text"] for r in rows], top, spool, str(block)))
    return reduce(DataFrame.unionByName, found)


def items_in_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """The ten best ``documents`` for each ``benchmark`` item."""
    return best_documents(*(spark.read.parquet(table_path(data_root, t)) for t in ("documents", "benchmark")))
