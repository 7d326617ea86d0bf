"""Vocabulary gaps between sources against a direct count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from riskframe.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, item string, rank string"


def direct(rows, least, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}
        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept
                     if counts[lang, s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", o, -v, k + 1) for k, (v, o) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", t.decode(), -v, k + 1) for k, (v, t) in enumerate(sorted(terms)[:top])}
    return out


def corpus():
    rng = random.Random(4)
    common = ["the", "The", "élan", "ÉLAN", "straße", "x" * 8, "x" * 9, "abcdefgh", "abcdefghi", "abcdefghijklmnopq", "ü" * 40]
    rare = [f"rare{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyz'[k % 6]}" for k in range(300)]
    rows = [(None, "en", "a"), ("", None, None), ("lone", "xx", "a"), ("other", "xx", "b"), ("1 2 3", "en", "empty")] * 2
    for k in range(400):
        words = rng.choices(common, k=rng.choice([3, 30])) + rng.choices(rare, k=5) + ["mark"] * (k % 7 == 0)
        rows.append((rng.choice([" ", "-", "_1"]).join(words), rng.choice(["en", "en", "de", None]), rng.choice("aaabc")))
    rows.append(("long " * 200_000, "en", "b"))
    return [(*r, "clash", "clash") for r in rows]


@pytest.mark.parametrize("bits", [1 << 26, 64])
def test_equals_a_direct_count(spark, bits):
    """Few bits let more rare terms through, and change nothing."""
    rows = corpus()
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), least_documents=4, top=3, bits=bits)
    assert {tuple(r) for r in got.collect()} == direct(rows, 4, 3)
    assert got.count() == len(direct(rows, 4, 3))


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
