"""Quality counts and verdicts against a direct count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskframe.llm.quality import judge

SCHEMA = "doc_id long, text string, kept int, words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered), failed)


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    good, bad = [f"good{i}" for i in range(80)], [f"$bad{i}%" for i in range(80)]
    texts = [None, "", " \n\n ", "a", "a\x0bb\x1cc d", "a b c a b c a b", "x\n\nx\nx \ny#<é>\U0001f600\n"]
    for words in [good] * 30 + [bad] * 5:
        line = " ".join(rng.choices(words, k=rng.choice([20, 60, 2000])))
        texts.append("\n".join([line] * rng.choice([1, 1, 1, 2])))
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)]
    trusted = spark.createDataFrame([(k,) for k in range(7, 30)] + [(None,), (9999,)], "doc_id long")
    out = judge(spark.createDataFrame(rows, SCHEMA), trusted)
    got = {r["doc_id"]: r for r in out.collect()}
    assert len(got) == len(rows) and out.columns[:3] == ["doc_id", "text", "words"]
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"],
                r["base_failed"]) == counts(text), text
        assert r["kept"] == (not r["base_failed"] and "$bad" not in text)
    assert "Python" not in out._jdf.queryExecution().toString()


def test_no_documents_or_no_trusted_ones(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert judge(spark.createDataFrame([], SCHEMA), none).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    assert judge(spark.createDataFrame([(1, text, 0, "")], SCHEMA), none).first()["kept"]
