"""Patterns against plain regular expressions; the tagger on held-out examples.

All personal data here is made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from riskframe.llm import pii
from riskframe.llm.bilstm_crf import Tagger, symbols

SCHEMA = "doc_id long, text string, spans int, base string"


@pytest.fixture(scope="module")
def tagger():
    labelled = pii.made_windows(3000)
    model = Tagger(len(pii.KINDS) + 1)
    model.fit(np.stack([symbols(p, pii.WINDOW) for p, _ in labelled]), np.stack([t for _, t in labelled]), 500)
    return model


def plain(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub(r"[^0-9]", "", m[0])
        if 16 <= len(d) <= 19 and pii.luhn(d):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 8 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]


def test_patterns_equal_regular_expressions():
    rng = random.Random(3)
    pieces = ["a", "Z.9", "@", "b.co", "x@y.z", "_d@e.f", "1.2.3.4", "256.1.1.1", "0001.2.3.4", ".5", "4111111111111111",
              "4111 1111-1111 1111", " ", "+1 (555) 010-9999", "+", "-", "é", "12", "\n", "1" * 30]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 9)))
        assert pii.pattern_spans(text) == plain(text), text


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = Tagger(3)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    x, y = rng.integers(0, 128, (4, 7)), rng.integers(0, 3, (4, 7))
    _, grads = model.gradients(x, y)
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = model.p[name][at]
        ends = []
        for step in (1e-2, -1e-2):
            model.p[name][at] = before + step
            ends.append(model.gradients(x, y)[0])
        model.p[name][at] = before
        assert (ends[0] - ends[1]) / 2e-2 == pytest.approx(g[at], rel=0.05, abs=1e-3)


def test_windows_without_tags_need_no_search(monkeypatch):
    rng, search, searched = np.random.default_rng(5), Tagger._best_tags, []
    monkeypatch.setattr(Tagger, "_best_tags", lambda self, e: searched.append(e.shape[2]) or search(self, e))
    tagged = 0
    for seed in range(60):
        model = Tagger(4, seed)
        model.p["moves"] = rng.normal(-1, 1, (4, 4)).astype(np.float32)
        model.p["bias"][0] = rng.uniform(0, 4)
        x = rng.integers(0, 128, (100, rng.integers(1, 12)))
        want = search(model, model.emissions(x))
        assert (model.decode(x) == want).all()
        tagged += int(want.any(axis=1).sum())
    assert 0 < tagged <= sum(searched) < 6000


def test_tagger_on_held_out_windows(tagger):
    held = pii.made_windows(400, seed=99)
    got = tagger.decode(np.stack([symbols(p, pii.WINDOW) for p, _ in held]))
    want = np.stack([t for _, t in held])
    assert (got == want).mean() > 0.97
    cards = "the numbers 4111111111111111 5500005555555559 are side by side"
    assert ("card", 12, 28) in pii.all_spans([cards], tagger)[0][1]
    assert pii.all_spans(["Version 2.0 of 2024, with 3 parts and no names. " * 50], tagger)[0][1] == []


def test_tagger_reads_every_character():
    address = "someone.at.home"

    class Tags:
        """Tags the letters of the address."""

        def decode(self, x):
            return np.isin(x, [ord(c) for c in address]).astype(np.int64)
    for before in (0, 1, 95, 329, 383, 400, 5000):
        text = "-" * before + address + "-" * 300  # neither a digit nor an @ anywhere
        assert pii.tagged_spans(["", text, "-"], Tags()) == [[], [("email", before, before + len(address))], []]


def test_documents(spark, tagger):
    texts = [None, "", "no data", "mail a.b@c.org now", "x" * 70_000 + " a@b.co " + "1" * 30_000, "mail a.b@c.org now"]
    docs = spark.createDataFrame([(k if k else None, t, 1, "x") for k, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in pii.find_pii(docs, tagger).collect()}
    for k, text in enumerate(texts):
        assert [tuple(s) for s in got[k or None]["base"]] == pii.pattern_spans(text or "")
    digests = {r["doc_id"]: r for r in pii.span_digests(pii.find_pii(docs, tagger)).collect()}
    assert digests[3]["base_sha256"] == hashlib.sha256(b"email:5:14").hexdigest() and digests[3]["spans"] == "email:5:14"
    assert [digests[4][f"n_{k}"] for k in pii.KINDS[:4]] == [1, 0, 0, 0]
    assert digests[1]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    clean = {r["doc_id"]: r["text"] for r in pii.redacted(docs, tagger).collect()}
    assert clean[3] == "mail <email> now" and clean[None] is None and clean[1] == "" and clean[2] == "no data"
    assert pii.redacted(docs, tagger).columns == docs.columns
    assert pii.find_pii(docs.limit(0), tagger).count() == 0
