"""How far the sources of each language differ in their vocabulary.

Only terms that occur in enough documents of a language count.  They are found by iceberg prefix
refinement: the first level counts documents per term prefix of a few bytes; each further level extends
the prefixes that reached the threshold, and a longer term is only looked at while its prefix is among
them.  No term can be in more documents than its prefix, so the rare terms, which are most of a corpus's
vocabulary, are dropped early.  The refinement ends when only complete terms are left.

Which prefixes go on is told to the tasks by a bitmap of fixed size.  Two prefixes can share a bit, which
lets some rare terms through to the next count but loses none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.spool import Spool
from riskframe.llm.terms import LETTERS, chunks, flat_terms
from riskframe.llm.words import mix
from riskframe.session import table_path

FIRST_WIDTH = 8
BITMAP_BITS = 1 << 26
SCALE = 1_000_000_000
CELLS = 1 << 20
_COUNTS = "lang string, source string, term binary, whole boolean, documents long, occurrences long"
_FOUND = "lang string, source string, part string, item string, value long"


def _hashes(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array(values.to_pylist(), object), categorize=False)


class Bitmap:
    """Which prefixes go on, by hash of language and prefix, in 64-bit blocks."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def places(langs: np.ndarray, prefixes: np.ndarray, bits: int) -> np.ndarray:
        return (mix(langs ^ mix(prefixes)) % np.uint64(bits)).astype(np.int64)

    def has(self, lang: np.uint64, prefixes: np.ndarray) -> np.ndarray:
        at = self.places(lang, prefixes, 64 * len(self.blocks))
        return (self.blocks[at >> 6] >> (at & 63)) & 1 == 1


def _level(before: int, width: int, alive) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count, over rows of (text, lang, source), prefixes of ``width`` bytes and terms shorter than that.

    From the second level on only terms of at least ``before`` bytes whose prefix of that length is alive
    are counted.  Complete terms are counted per source, prefixes per language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column(0)):
                langs, sources = (batch.column(k).slice(start, len(texts)).dictionary_encode() for k in (1, 2))
                lang, source = (x.indices.to_numpy().astype(np.int64) for x in (langs, sources))
                terms, owner = flat_terms(texts, LETTERS, max(before, 1))
                coded = terms.dictionary_encode()
                term, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
                if alive is not None and len(term):
                    prefix = _hashes(pc.binary_slice(term, 0, before))
                    passes = np.stack([alive.value.has(h, prefix) for h in _hashes(langs.dictionary)])
                    at = np.flatnonzero(passes[lang[owner], code])
                    owner, code = owner[at], code[at]
                cut = pc.binary_slice(term, 0, width).dictionary_encode()
                keys, n = cut.dictionary, len(cut.dictionary) or 1
                whole = pc.less(pc.binary_length(keys), width).to_numpy(zero_copy_only=False)
                # Each term or prefix once per document, then per group of documents.
                seen, times = np.unique(owner * n + cut.indices.to_numpy()[code], return_counts=True)
                doc, key = np.divmod(seen, n)
                per_lang = len(sources.dictionary)
                group = lang[doc] * (per_lang + 1) + np.where(whole[key], source[doc], per_lang)
                found, back = np.unique(group * n + key, return_inverse=True)
                group, key = np.divmod(found, n)
                at = group % (per_lang + 1)
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(group // (per_lang + 1))),
                    sources.dictionary.take(pa.array(at, mask=at == per_lang)),
                    keys.take(pa.array(key)), pa.array(whole[key]), pa.array(np.bincount(back, minlength=len(found))),
                    pa.array(np.bincount(back, times, len(found)).astype(np.int64)),
                ], ["lang", "source", "term", "whole", "documents", "occurrences"])
    return run


def _places(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = Bitmap.places(_hashes(batch.column(0)), _hashes(batch.column(1)), bits)
            yield pa.RecordBatch.from_arrays([pa.array(places)], ["place"])
    return run


def frequent_terms(docs: DataFrame, least: int, spool: Spool, bits: int = BITMAP_BITS) -> DataFrame:
    """Terms in at least ``least`` documents of their language: ``lang``, ``term`` and ``found``, the
    occurrences per source.

    ``docs`` has the string columns ``text``, ``lang`` and ``source``.
    """
    spark, kept, alive, before, width = docs.sparkSession, [], None, 0, FIRST_WIDTH
    while True:
        counts = docs.select("text", "lang", "source").mapInArrow(_level(before, width, alive), _COUNTS)
        level = spool.write(
            counts.groupBy("lang", "source", "term", "whole").agg(F.sum("documents").alias("documents"),
                                                                  F.sum("occurrences").alias("occurrences"))
            .groupBy("lang", "term", "whole").agg(F.sum("documents").alias("documents"),
                                                  F.collect_list(F.struct("source", "occurrences")).alias("found"))
            .where(F.col("documents") >= least), f"terms-{width}")
        kept.append(level.where("whole").select("lang", "term", "found"))
        prefixes = level.where("NOT whole").select("lang", "term")
        found = (prefixes.mapInArrow(_places(bits), "place long").groupBy(F.expr("place div 64").alias("block"))
                 .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("set")).toPandas())  # bits / 64 rows at most
        if found.empty:
            return reduce(DataFrame.unionByName, kept)
        blocks = np.zeros(bits // 64, np.int64)
        blocks[found["block"]] = found["set"]
        alive = spark.sparkContext.broadcast(Bitmap(blocks))
        before, width = width, 2 * width


def share(count: int, total: int, n_terms: int) -> int:
    """The smoothed share of a term in a group, in parts of ``SCALE``."""
    return 1 + SCALE * (count + 2) // (total + 2 * n_terms)


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The triangular discrimination of two shares, rounded down."""
    return (p - q) * (p - q) // (p + q)


class _Shares:
    """Shares of one language's terms in each of its sources, with the language's own in the last column."""

    def __init__(self, sources: list[str], totals: list[int], n_terms: int):
        self.place = {s: k for k, s in enumerate(sources)}
        self.totals, self.n_terms = [*totals, sum(totals)], n_terms
        self.absent = np.array([share(0, t, n_terms) for t in self.totals])

    def matrix(self, counts: np.ndarray) -> np.ndarray:
        out = np.empty(counts.shape, np.int64)
        for k, total in enumerate(self.totals):
            values, back = np.unique(counts[:, k], return_inverse=True)
            out[:, k] = np.array([share(int(v), total, self.n_terms) for v in values])[back]
        return out


def _compare(groups: dict[str, _Shares], top: int):
    """Sums of gaps per pair of sources, and each source's ``top`` terms, over some of the terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {lang: np.zeros((len(g.place), len(g.place)), np.int64) for lang, g in groups.items()}
        best: dict[tuple[str, str], list[tuple[int, bytes]]] = {}
        for batch in batches:
            rows: dict[str, list] = {}
            for lang, term, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.setdefault(lang, []).append((term, found))
            for lang, terms in rows.items():
                shares = groups[lang]
                step = max(1, CELLS // len(shares.totals))
                terms.sort(key=lambda t: t[0])
                for start in range(0, len(terms), step):
                    part = terms[start:start + step]
                    counts = np.zeros((len(part), len(shares.totals)), np.int64)
                    for k, (_, found) in enumerate(part):
                        for f in found:
                            counts[k, shares.place[f["source"]]] = f["occurrences"]
                    counts[:, -1] = counts.sum(axis=1)
                    p = shares.matrix(counts)
                    for source, k in shares.place.items():
                        pairs[lang][k] += gap(p[:, k:k + 1], p[:, :-1]).sum(axis=0)
                        more = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > p[:, -1]))
                        values = gap(p[more, k], p[more, -1])
                        first = np.argsort(-values, kind="stable")[:top]
                        best[lang, source] = sorted(
                            [*best.get((lang, source), []), *((-int(values[i]), part[more[i]][0]) for i in first)])[:top]
        out = [(lang, a, "pair", b, int(pairs[lang][i, j])) for lang, g in groups.items()
               for a, i in g.place.items() for b, j in g.place.items() if i != j and pairs[lang][i, j]]
        out += [(lang, source, "term", term.decode(), -value) for (lang, source), terms in best.items() for value, term in terms]
        kinds = (*[pa.string()] * 4, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True) if out else [()] * 5, kinds, strict=True)],
            ["lang", "source", "part", "item", "value"])
    return run


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10,
                      bits: int = BITMAP_BITS) -> DataFrame:
    """Compare the sources of each language by the terms that ``least_documents`` of its documents hold.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair``, ``item`` is
    each other source of the language and ``value`` the sum of ``gap`` over all kept terms.  In part
    ``term``, it is one of the ``top`` kept terms that are more frequent in the source than in the language.

    Null texts, languages and sources count as empty strings.  A source without kept terms has pairs, with
    value 0 if its language has no kept term at all, and no terms.  Repeated rows are documents of their
    own.  Texts of any length are read whole.  An empty table gives no rows.  Only ``text``, ``lang`` and
    ``source`` are read.  The table of sources is sent to every task; the result holds every pair of them.
    """
    spool = Spool(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = frequent_terms(docs, least_documents, spool, bits)
    n_terms = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    sums = (kept.select("lang", F.explode("found").alias("f")).groupBy("lang", "f.source")
            .agg(F.sum("f.occurrences").alias("total")))
    groups = spool.write(docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
                         .fillna(0, ["total"]), "groups")
    totals = groups.orderBy("lang", "source").toPandas()
    shares = {lang: _Shares(g["source"].tolist(), g["total"].tolist(), n_terms[lang])
              for lang, g in totals.groupby("lang") if lang in n_terms}
    found = spool.write(kept.mapInArrow(_compare(shares, top), _FOUND), "found")
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(other, "lang").where("source != item")
             .join(found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")),
                   ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.unionByName(found.where("part = 'term'")).withColumn("rank", place)
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def compared_sources(spark: SparkSession, data_root: str) -> DataFrame:
    """The sources of ``documents`` compared within each language."""
    return source_divergence(spark.read.parquet(table_path(data_root, "documents")))
