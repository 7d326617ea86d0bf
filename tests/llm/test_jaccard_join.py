"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from riskframe.llm.jaccard_join import SizeLevels, join_region, similar_classes, without_near_duplicates

SCHEMA = "doc_id long, text string, n int, region string"


def all_pairs(rows, width, num, den):
    """doc_id -> (set size, smallest reachable doc_id), by comparing every pair."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = ({tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
                        or ({tuple(words)} if words else set()))
    best = {k: k for k in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])]
    while True:
        before = dict(best)
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
        if before == best:
            return {k: (len(sets[k]), best[k]) for k in sets}


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=25)
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE two", "É a b c", "é a b c"]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([4, 11, 40, 90, 200]))
        if rng.random() < 0.4:
            base = base + passage
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join(copy))
    rng.shuffle(texts)
    return [(i * 7, t, 1, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "threshold", "limit"), [(3, "0.9", 4096), (5, "0.8", 4096), (3, "0.9", 3)])
def test_matches_all_pairs(spark, width, threshold, limit):
    rows = corpus(width + limit)
    got = similar_classes(spark.createDataFrame(rows, SCHEMA), width, threshold, limit).collect()
    num = {"0.9": 9, "0.8": 8}[threshold]
    want = all_pairs(rows, width, num, 10)
    assert {r[0]: (r[1], r[2]) for r in got} == want
    assert len(got) == len(rows)


def test_large_regions_split_around_pivots():
    rng = np.random.default_rng(3)
    bases = [rng.choice(10_000, 60, replace=False) for _ in range(30)]
    sets = []
    for base in bases:
        for _ in range(12):
            s = base.copy()
            s[rng.integers(0, 60, rng.integers(0, 5))] = rng.integers(0, 10_000, 1)
            sets.append(np.unique(s).astype(np.uint64))
    whole = join_region(sets, Fraction("0.9"), leaf=10_000)
    assert join_region(sets, Fraction("0.9"), leaf=16) == whole
    assert len(set(whole)) > 25


@pytest.mark.parametrize("threshold", [Fraction("0.9"), Fraction("0.8")])
def test_linked_sets_have_a_part_in_common(threshold):
    rng, levels, met = np.random.default_rng(1), SizeLevels(threshold), 0
    def draw(n):
        return rng.integers(1, 1 << 63, n).astype(np.uint64)
    for _ in range(4000):
        common = draw(rng.choice([4, 9, 10, 30, 100, 700]))
        free = int(len(common) / threshold) - len(common)  # as many other shingles as a link allows
        left = rng.integers(0, free + 1)
        a, b = (np.unique(np.concatenate((common, draw(k)))) for k in (left, free - left))
        assert len(a) == len(b) == len(common) or set(levels.signatures(a)) & set(levels.signatures(b))
        other = draw(len(a))
        met += bool(set(levels.signatures(a)) & set(levels.signatures(other)))
    assert met < 40  # unrelated sets hardly ever do


def test_no_clash_with_other_columns(spark):
    rows = [(1, "a b c d", 5), (2, "a b c d", 6), (3, "other words here", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_id long")
    assert sorted(map(tuple, without_near_duplicates(docs).collect())) == [rows[0], rows[2]]


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a b c d", 1, "x")] * 3 + [(None, "a b c d", 1, "x"), (None, "only this one", 1, "x"), (5, None, 1, "x")]
    got = similar_classes(spark.createDataFrame(rows, SCHEMA), 3, "0.9").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 2, 1)] * 3 + [(None, 2, 1), (None, 1, None), (5, 0, 5)], key=str)
    assert similar_classes(spark.createDataFrame([], SCHEMA), 3, "0.9").count() == 0
