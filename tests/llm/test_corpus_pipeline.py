"""The stages on a small corpus with one planted case each.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeioustrln", k=6)) for _ in range(900)]
    def text(n=120):
        return " ".join(rng.choices(vocabulary, k=n))
    texts = {k: text() for k in range(60)}
    item = text(30)
    texts |= {100: texts[5], 101: texts[6] + " more", 102: text() + " " + item + " " + text(), 103: "short",
              104: text() + " mail x.y@mail1.example.com " + text(10), 105: None, 106: ""}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(k, t, "en", None, len(t or "")) for k, t in texts.items()]
    root = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{root}/{k}")
        out = spark.read.parquet(f"{root}/{k}")
        if k < 4:
            assert out.dtypes == docs.dtypes
            kept.append({r["doc_id"]: r["text"] for r in out.collect()})
        docs = out
    clean = set(range(60))
    assert set(kept[0]) == clean | {100, 101, 102, 104}
    assert set(kept[1]) == clean | {102, 104}
    assert set(kept[2]) == clean | {104}
    assert "<email>" in kept[3][104] and all(kept[3][k] == texts[k] for k in clean)
    assert {r["doc_id"] for r in docs.collect()} == clean | {104}
