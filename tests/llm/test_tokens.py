"""Token ids, token files and packing against whole-text encoding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskframe.llm.packing import SEQUENCE, pack_documents
from riskframe.llm.token_files import token_checksums, token_starts, write_token_files
from riskframe.llm.tokens import DEFAULT_FILE, TokenEncoder

SCHEMA = "doc_id long, text string, ids string, row int"
TEXTS = [None, "", " ", "a  b", " a ", "x\ny z.\nq", "a_b. c²! d€. it's. 's. ok'", "<|endoftext|> a <|endoftext|>",
         "don't  'll x", "a\tb c", "　 a\xa0 b", "é" * 50 + " " + "z" * 100, "a.\n\nb", "word " * 5000]
ROWS = [(90 - k, t, "x", 0) for k, t in enumerate(TEXTS * 2)] + [(None, "no id", "x", 0)]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_pieces_give_the_ids_of_the_whole_text(whole):
    texts = [*TEXTS, "a\u2003 b", "x \x85y", "p \x1cq", " ", "\n \n"] * 2
    assert list(TokenEncoder().documents(pa.array(texts))) == [whole(t) for t in texts]
    assert list(TokenEncoder().documents(pa.array([], pa.string()))) == []


def test_texts_beyond_one_chunk_keep_their_order(whole, monkeypatch):
    monkeypatch.setattr("riskframe.llm.tokens.CHUNK_BYTES", 50)
    texts = [f"word {k} of  {k % 7}" if k % 3 else "long " * k for k in range(60)]
    assert list(TokenEncoder().documents(pa.array(texts))) == [whole(t) for t in texts]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, tmp_path, whole, encoding):
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame(ROWS, SCHEMA), path, encoding=encoding)
    got = {r["doc_id"]: r for r in token_starts(spark, path).join(token_checksums(spark, path), ["file", "row"]).collect()}
    start = 0
    for doc_id, text, *_ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0])):
        ids = whole(text)
        assert (got[doc_id]["start"], got[doc_id]["n_tokens"], got[doc_id]["ids_crc32"]) == (
            start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert len(got) == len(ROWS)


def test_packing_is_whole_and_tight(spark, whole):
    rows = ROWS + [(1000 + k, "some words " * (k * 37 % 900), "x", 0) for k in range(300)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA)).toPandas()
    for doc_id, text, *_ in rows:
        ids = whole(text)
        mine = got[got.doc_id.isna() if doc_id is None else got.doc_id == doc_id].sort_values("piece")
        assert mine.piece.tolist() == list(range(len(mine)))
        assert mine.start.tolist() == [0, *mine.length.cumsum().tolist()[:-1]]
        assert mine.length.sum() == len(ids) // 4 and (mine.length.iloc[1:] == SEQUENCE).all()
        for p in mine.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)])
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= SEQUENCE
    assert got.sequence_id.nunique() <= -(-got.length.sum() // SEQUENCE) * 1.02 + 1


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert pack_documents(none).count() == 0
    write_token_files(none, str(tmp_path / "ids"))
    assert token_starts(spark, str(tmp_path / "ids")).count() == 0
