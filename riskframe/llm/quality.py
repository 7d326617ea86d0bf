"""Quality rules: base counts of every text and a log-likelihood ratio of hashed n-grams.

Words and word pairs are hashed into buckets.  Two multinomials over the buckets are counted,
one from trusted documents and one from the whole corpus.  A document's score is the mean over
its n-grams of log(trusted / corpus), so long texts score no lower than short ones, and every
document at or above the threshold is kept.

All of it is DataFrame functions.  The only data that reaches the driver is the table of
``BUCKETS`` counts, whose size does not depend on the corpus.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import table_path

BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 20_000
LEAST_SCORE = -0.1
#: Weight of the corpus shares, in n-grams, that the trusted counts start from; with little trusted text
#: the ratios stay near 0.
PRIOR = 4 * BUCKETS
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[^#*$%&|<>]+"


def _word_hashes(df: DataFrame) -> DataFrame:
    """Add ``words`` and their hashes ``h`` for column ``text``."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), BLANKS), "")
    return df.withColumn("words", words).withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))


def _buckets(h: str) -> Column:
    """Bucket of every word, then of every word pair."""
    pairs = F.transform(F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))),
                        lambda x, i: F.pmod(F.xxhash64(F.get(h, i), x), F.lit(BUCKETS)).cast("int"))
    return F.concat(F.transform(h, lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")), pairs)


def fit_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of the trusted to the whole corpus for every bucket.

    ``trusted`` has a ``doc_id`` per trusted document; at most ``TRUSTED_DOCUMENTS`` of them, those
    with the smallest hash, describe the target, which bounds what is broadcast.  The corpus
    counts cover all documents.  Without any trusted text every ratio is 0.
    """
    target = (trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_DOCUMENTS))
    rows = docs.select("doc_id", "text").join(
        F.broadcast(target), F.col("doc_id") == F.col("trusted_id"), "left")
    grams = _word_hashes(rows).select(F.col("trusted_id").isNotNull().cast("long").alias("is_trusted"),
                                      F.explode(_buckets("h")).alias("bucket"))
    counts = {r[0]: r[1:] for r in grams.groupBy("bucket").agg(F.count("*"), F.sum("is_trusted")).collect()}
    corpus, wanted = (sum(c[k] for c in counts.values()) for k in (0, 1))
    if not wanted:
        return [0.0] * BUCKETS
    ratios = [0.0] * BUCKETS
    for bucket, (seen, trusted_seen) in counts.items():
        share = seen / corpus
        ratios[bucket] = log((trusted_seen + PRIOR * share) / (wanted + PRIOR) / share)
    return ratios


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur twice or more.

    Equal windows become neighbours once sorted; the starts of those, in text order, cover three
    words each, less what the next one covers too.
    """
    windows = F.transform(F.slice("h", 3, F.greatest(F.size("h") - 2, F.lit(0))),
                          lambda x, i: F.xxhash64(F.get("h", i), F.get("h", i + 1), x))
    df = df.withColumn("windows", windows)
    df = df.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("w"), i.alias("i"))))))
    twice = F.filter("ordered", lambda x, i: (
        (F.get("ordered", i - 1)["w"] == x["w"]) | (F.get("ordered", i + 1)["w"] == x["w"])))
    df = df.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda acc, i: F.struct(
        (acc["n"] + F.least(i - acc["last"], F.lit(3))).alias("n"), i.alias("last")))["n"]
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def judge(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Every document with its base counts, score and verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated three-word windows),
    ``score`` and ``kept`` to the columns of ``docs``; columns of these names are replaced.
    A null or empty text has no words and fails; repeated rows are judged alike.
    """
    ratios = F.split(F.lit(",".join(f"{r:.6f}" for r in fit_ratios(docs, trusted))), ",").cast("array<double>")
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")
    rest = [c for c in docs.columns if c not in counted and c != "text"]
    df = _word_hashes(docs.select("text", F.struct(*rest).alias("rest")))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumn("lines", lines)
    df = df.select(
        "rest", "text", "h", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(F.coalesce("text", F.lit("")), SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    df = _repeated_words(df).withColumn("grams", _buckets("h"))
    total = F.aggregate("grams", F.lit(0.0), lambda acc, b: acc + F.get(ratios, b))
    df = (df.withColumn("base_failed", (F.col("n_words") < 50)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
          .withColumn("score", F.when(F.col("n_words") > 0, total / F.size("grams"))))
    return df.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c)
                       for c in docs.columns if c not in counted), *counted[:6], "score",
                     (~F.col("base_failed") & (F.coalesce("score", F.lit(0.0)) >= least_score)).alias("kept"))


def good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    judged = judge(docs.select("doc_id", "text", F.struct(*docs.columns).alias("document")), trusted)
    # Without a row number in the condition, the optimizer moves the filter below the counts and repeats
    # their nested expressions until planning no longer ends.
    numbered = judged.select("document", "kept", F.monotonically_increasing_id().alias("row"))
    return numbered.where("kept AND row >= 0").select("document.*")


def trusted_labels(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def judged_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Counts and verdict of every one of ``documents``, with ``labels`` as the trusted target."""
    docs = spark.read.parquet(table_path(data_root, "documents")).select("doc_id", "text")
    return judge(docs, trusted_labels(spark.read.parquet(table_path(data_root, "labels")))).drop("text")
