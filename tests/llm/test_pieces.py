"""Merge rounds against the model's own library, and the way back to text."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from riskframe.llm.pieces import DEFAULT_FILE, PieceCoder, decode_documents, encode_documents, encoded_digests

TEXTS = ["", "a", " ", "  a b ", "a\0b", "\n", "a▁b", "<s>x</s>", "<0x0A>", "�", "　x", "é 🙂 ͸q͸͸",
         "aaaa" * 50, "thethethe" * 400, "x" * 30_000, "word " * 5000]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def random_texts(model, rng):
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.get_piece_size())]
    for _ in range(1500):
        yield "".join(rng.choices(pieces, k=rng.randint(1, 60)))
        yield "".join(rng.choices(pieces, k=rng.randint(1, 60))).replace(" ", "")  # one long word
        yield "".join(rng.choices("abto. theri\n", k=rng.randint(1, 300)))
        yield "".join(chr(rng.choice([rng.randint(1, 0x250), rng.randint(0x3000, 0x9FFF)])) for _ in range(30))


def test_ids_and_texts_equal_the_library(model):
    coder, texts = PieceCoder(), [*TEXTS, *random_texts(model, random.Random(3))]
    for part in (texts[:100], texts[100:], texts[:200]):  # the last part is known from the others
        ids = coder.encode([t.encode() for t in part])
        assert ids.to_pylist() == [[*model.encode(t), model.eos_id()] for t in part]
        assert [t.decode() for t in coder.decode(ids)] == [model.decode(i) for i in ids.to_pylist()]
    assert coder.encode([]).to_pylist() == []


def test_lists_that_are_no_encoded_text(model):
    lists = [[], [2], [1, 264], [203, 203, 264], [264, 203], [0, 264], [13]]
    got = PieceCoder().decode(pa.array(lists, pa.list_(pa.int32())))
    assert [t.decode() for t in got] == [model.decode(i) for i in lists]


def test_documents_and_back(spark, model, tmp_path):
    rows = [(k, t, "x") for k, t in enumerate([None, *TEXTS, *TEXTS])] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    want = {k: [*model.encode(t or ""), model.eos_id()] for k, t, _ in rows}
    encoded = encode_documents(docs)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == want
    assert {r["doc_id"]: r["text"] for r in decode_documents(encoded).collect()} == {k: model.decode(v) for k, v in want.items()}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r in encoded_digests(spark, str(tmp_path)).collect():
        ids = want[r["doc_id"]]
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(model.decode(ids).encode()).hexdigest())
    assert encode_documents(docs.limit(0)).count() == 0
