"""Shards: whole groups, gapless slots and tight balance."""

from __future__ import annotations

import random
import zlib

import numpy as np

from riskframe.llm.sharding import difference, shard_documents

SCHEMA = "doc_id long, text string, shard string, size int"


def test_differencing_beats_the_greedy_rule():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 5000, 400)
    parts = np.zeros((400, 16), np.int64)
    parts[:, 0] = sizes
    total, to = difference(parts)
    assert np.array_equal(total, np.bincount(to[:, 0], sizes, 16))
    greedy = np.zeros(16, np.int64)
    for s in sorted(sizes, reverse=True):
        greedy[greedy.argmin()] += s
    assert np.ptp(total) < np.ptp(greedy)


def test_documents(spark):
    rng = random.Random(4)
    texts = [None, "", "é"] + ["x" * rng.randrange(1, 400) + str(rng.randrange(300)) for _ in range(1500)]
    texts += [texts[9]] * 200
    rows = [(k, t, "x", 0) for k, t in enumerate(texts)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), fan_in=100).toPandas().sort_values("doc_id")
    data = [(t or "").encode() for t in texts]
    assert got["size"].tolist() == [len(d) + 1 for d in data]
    assert got["text_crc32"].tolist() == [zlib.crc32(d) for d in data]
    assert len({(d, s) for d, s in zip(data, got["shard"], strict=True)}) == len(set(data))
    for _, s in got.groupby("shard"):
        assert sorted(s["slot"]) == list(range(len(s)))
    bytes_ = got.groupby("shard")["size"].sum()
    rest = bytes_.drop(got["shard"].iloc[9]) if bytes_.max() > 1.1 * bytes_.median() else bytes_
    assert np.ptp(rest) <= 0.01 * rest.mean() + 2
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
