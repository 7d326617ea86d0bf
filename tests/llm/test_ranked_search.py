"""Ranked search against scoring every document on its own."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from riskframe.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def direct(docs, items, top):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    bags = [(d, b) for d, b in bags if b]
    n_docs, length = len(bags), sum(sum(b.values()) for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in set(items):
        found = []
        for doc_id, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n_docs // length
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if bag[t])
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item_id, k + 1, d, -s) for k, (s, d) in enumerate(sorted(found)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("limits", [{}, {"ITEM_BYTES": 60, "EXPANDED": 50}])
def test_equals_scoring_every_document(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(7)
    words = [f"w{k}" for k in range(40)] + ["Été", "été", "ЖЖ", "A1"]
    texts = [None, "", "?!", "the same words w1 w2", *(" ".join(rng.choices(words, k=rng.choice([2, 5, 50]))) for _ in range(150))]
    texts += ["w3 w5 w5"] * 60 + ["w5, w3. W5"] * 20 + ["w7 " * 100_000]
    docs = list(enumerate(rng.sample(texts, len(texts)))) + [(None, "w1 w2 w3")]
    docs += docs[:5]
    items = [(1, "w3 w5"), (1, "w3 w5"), (1, "w9 Été"), (2, None), (3, ""), (4, "unknown"), (5, "w5 w5 w1 a1"), (None, "ЖЖ")]
    got = ranked_search.best_documents(
        spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "doc_id long, text string, n int, item_id string").repartition(4),
        spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, score string"), top=10)
    assert sorted(map(tuple, got.collect()), key=str) == direct(docs, items, 10)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
