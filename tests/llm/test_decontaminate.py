"""Leaked benchmark items against a direct comparison of all pairs."""

from __future__ import annotations

import random

from riskframe.llm.decontaminate import find_leaks, without_leaks

DOCS, ITEMS = "doc_id long, text string, item_id int, hits int", "item_id long, text string, doc_id int"


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_matches_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    items = [(k, " ".join(rng.choices(words, k=rng.choice([5, 8, 30, 70]))), 0) for k in range(40)]
    items += [(100, None, 0), (101, "", 0), (102, "too short", 0), (103, items[3][1], 0)]
    docs = [(900, None, 0, 0), (901, " ", 0, 0), (902, "Too\nshort", 0, 0), (None, items[0][1], 0, 0), (None, "clean text", 0, 0)]
    for k in range(150):
        text = rng.choices(words, k=rng.choice([3, 50, 3000]))
        for _ in range(rng.choice([0, 1, 2])):
            leak = rng.choice(items[:40])[1].upper().split()
            for _ in range(rng.choice([0, 1, 2])):
                leak[rng.randrange(len(leak))] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = leak
        docs.append((k, "\t".join(text), 0, 0))
    want = sorted((d[0] is None, d[0] or 0, i[0]) for d in docs for i in items
                  if (s := shingles(i[1])) and 10 * len(s & shingles(d[1])) >= 8 * len(s))
    d, b = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    got = find_leaks(d, b).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["item_id"]) for r in got) == want
    dirty = {w[:2] for w in want}
    clean = without_leaks(d, b)
    assert clean.columns == d.columns
    assert sorted(r["text"] or "" for r in clean.collect()) == sorted(
        t or "" for i, t, *_ in docs if (i is None, i or 0) not in dirty or t == "clean text")


def test_empty_tables(spark):
    none, item = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b c d e f", 0)], ITEMS)
    assert find_leaks(none, item).count() == 0
    assert find_leaks(spark.createDataFrame([(1, "a b c d e f", 0, 0)], DOCS), item.limit(0)).count() == 0
